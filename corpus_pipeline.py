"""Clean a text corpus and encode it for training, stage by stage.

Each stage takes `(spark, docs, tables_dir)`: the documents its predecessor
kept, and the folder with the tables `labels` and `benchmark`.  It returns the
documents it keeps, with the columns of the table `documents`; the last stage
returns their token ids.  `run` writes each result as Parquet and reads it
back as the input of the next stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import Vocabulary, tokenizer_path
from tessera.llm.bpe_codec import encode
from tessera.llm.decontamination import without_contaminated
from tessera.llm.quality import learn_quality
from tessera.llm.repeated_text import remove_repeats
from tessera.llm.rows import small_batches
from tessera.llm.simhash import keep_one_each
from tessera.session import read_table, staged


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text the quality model accepts; it learns from the labelled ones among `docs`."""
    small_batches(spark)
    model = learn_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(model.score(F.col("text")) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked: that with the smallest id."""
    return keep_one_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without passages of 200 bytes and more that stand earlier in the corpus; each first copy stays.

    Every document stays, if need be with an empty text.  `n_chars` follows the text.
    """
    cleaned = remove_repeats(docs, as_text=True)
    changed = F.col("n_removed") > 0
    return cleaned.withColumn("text", F.when(changed, F.col("kept")).otherwise(F.col("text"))).select(
        *[F.when(changed, F.length("text")).otherwise(F.col(c)).cast("long").alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns]
    )


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no passage with an item of the benchmark."""
    return without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """`(doc_id, source, lang, n_tokens, ids)` of every document."""
    ids = encode(F.col("text"), Vocabulary.load(tokenizer_path("word_bpe_49k.json")))
    return docs.select("doc_id", "source", "lang", ids.alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_passages),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` of `tables_dir`."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
