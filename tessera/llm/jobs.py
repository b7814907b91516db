"""Corpus jobs over the tables `documents`, `labels` and `benchmark`.

Each job takes `(spark, tables_dir)`, reads whole tables and returns a
DataFrame with one row per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import piece_codec
from tessera.llm.bpe import Vocabulary, tokenizer_path
from tessera.llm.bpe_codec import round_trip
from tessera.llm.decontamination import contaminated
from tessera.llm.fill_in_middle import fill_in_middle, restore
from tessera.llm.language_id import learn_languages
from tessera.llm.quality import learn_quality
from tessera.llm.repeated_text import remove_repeats
from tessera.llm.rows import read_documents
from tessera.llm.sharding import balanced_shards
from tessera.llm.simhash import near_duplicate_groups
from tessera.llm.token_counts import with_token_counts
from tessera.session import read_table


def fold(id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo `folds`."""
    return F.crc32(id.cast("string").cast("binary")) % folds


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    documents = read_documents(spark, tables_dir).select("doc_id", "text")
    counted = with_token_counts(documents, Vocabulary.load(tokenizer_path("byte_bpe_50k.json")))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    return coding_digests(spark, tables_dir, round_trip(F.col("text"), Vocabulary.load(tokenizer_path("word_bpe_49k.json"))))


def encode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What `encode_documents` returns, for a SentencePiece vocabulary with begin and end ids."""
    vocabulary = piece_codec.PieceVocabulary(tokenizer_path("piece_bpe_32k.model"))
    return coding_digests(spark, tables_dir, piece_codec.round_trip(F.col("text"), vocabulary))


def coding_digests(spark: SparkSession, tables_dir: str, coded: Column) -> DataFrame:
    """Token count and digests of every document from its packed ids and decoded text in `coded`."""
    coded = read_documents(spark, tables_dir).select("doc_id", coded.alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle example of every document: its form and cuts, with digests of the example and of the text rebuilt from it."""
    made = fill_in_middle(read_documents(spark, tables_dir).select("doc_id", "text"), "doc_id")
    return made.select(
        "doc_id",
        "n",
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document id of its group of near duplicates."""
    return near_duplicate_groups(read_documents(spark, tables_dir))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from 0 to 1, learnt from two of three folds of the labels."""
    documents = read_documents(spark, tables_dir).select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = learn_quality(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document with a calibrated score, learnt from three of four folds."""
    documents = read_documents(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = learn_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.accepted")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 16 shards of nearly equal bytes, with equal texts side by side."""
    text = F.coalesce("text", F.lit(""))
    sizes = read_documents(spark, tables_dir).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    dealt = balanced_shards(sizes, F.col("size"), [F.col("text_hash"), F.col("doc_id")], 16)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item: one row per document and item."""
    return contaminated(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 200 bytes and more that also stand elsewhere, first copies included."""
    documents = read_documents(spark, tables_dir).select("doc_id", "text")
    cleaned = remove_repeats(documents, keep_first=False)
    return cleaned.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
