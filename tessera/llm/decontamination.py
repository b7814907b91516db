"""Find documents that hold passages of evaluation items, a few changed words allowed.

Spaced seeds are fixed masks over neighbouring words: each keeps six words and
ignores those between them, so a changed word under a gap does no harm.  Seeds
of all documents are joined with those of the items.  Each hit fixes how the
two texts lie against each other; around it the words are compared one by one,
and the stretch with the best balance of equal and changed words decides.

Everything runs as DataFrame expressions.  Seeds of documents are probed where
they arise as long as the optimiser finds those of the items small enough to
broadcast; otherwise both sides are shuffled by seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import staged

#: Word offsets that each mask keeps.  In 13 words with any two changed, at least one of them still fits somewhere.
MASKS = ((0, 1, 3, 4, 5, 6), (0, 1, 2, 5, 8, 9))
#: What a changed word costs where an equal word counts one.
CHANGED = 2
#: So many words in a row count as a passage if at most `TOLERATED` of them are changed.
PASSAGE = 13
TOLERATED = 2


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased words (runs of letters and digits) of a text."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def seeds(hashes: Column) -> Column:
    """Hashes under every mask at every position, interleaved: element `n` is mask `n % masks` at word `n / masks`.

    Where a mask reaches over the end of the text its element is NULL.
    """
    n, shortest = len(MASKS), min(m[-1] for m in MASKS)

    def seed(k: Column) -> Column:
        at, out = F.floor(k / n).cast("int"), F
        for i, mask in enumerate(MASKS):
            value = F.xxhash64(F.lit(i), *[F.get(hashes, at + offset) for offset in mask])
            out = out.when((k % n == i) & (at + mask[-1] < F.size(hashes)), value)
        return out

    positions = F.sequence(F.lit(0), (F.size(hashes) - shortest) * n - 1)
    return F.when(F.size(hashes) > shortest, F.transform(positions, seed))


def best_stretch(item: Column, document: Column, shift: Column) -> Column:
    """Struct `(best, passage)` of `item` words laid on `document` words `shift` further on.

    `best` is the best balance of any stretch; `passage` tells whether any
    `PASSAGE` words in a row have at most `TOLERATED` changed.
    """
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("recent"), F.lit(0).alias("best"), F.lit(False).alias("passage"))

    def step(state: Column, i: Column) -> Column:
        equal = F.get(item, i) == F.get(document, i + shift)
        now = F.greatest(state["now"] + F.when(equal, 1).otherwise(-CHANGED), F.lit(0))
        recent = F.shiftleft(state["recent"], 1).bitwiseAND((1 << PASSAGE) - 1) + F.when(equal, 1).otherwise(0)  # a bit for each equal word
        return F.struct(
            now.alias("now"),
            recent.alias("recent"),
            F.greatest(state["best"], now).alias("best"),
            (state["passage"] | (F.bit_count(recent) >= PASSAGE - TOLERATED)).alias("passage"),
        )

    return F.aggregate(F.sequence(F.lit(0), F.size(item) - 1), start, step, lambda s: F.struct(s["best"].alias("best"), s["passage"].alias("passage")))


def contaminated(
    documents: DataFrame, items: DataFrame, id: str = "doc_id", item_id: str = "item_id", text: str = "text",
    evidence: int = 9,
) -> DataFrame:
    """One row `(id, item_id, evidence)` for each document and item that share a passage.

    `evidence` is the number of equal words less two for each changed word in
    the best stretch.  At least the given one is asked for, or 13 words in a
    row of which at most two are changed; those have 7 or more.  Seven equal
    words alone are no passage, as common phrases are that long.  Items and
    documents with fewer words than asked for, empty and NULL texts match
    nothing.  Rows alike in all columns
    used are reported once; other columns play no part.
    """
    found = verified(documents, items, id, item_id, text, evidence)
    return found.groupBy("id", "item_id").agg(F.max("evidence").alias("evidence")).select(
        F.col("id").alias(id), F.col("item_id").alias(item_id), "evidence"
    )


def verified(documents: DataFrame, items: DataFrame, id: str, item_id: str, text: str, evidence: int) -> DataFrame:
    """`(key, id, item_id, evidence)` of every way in which a document and an item fit together."""
    key = F.xxhash64(documents[id], documents[text])
    texts = documents.select(key.alias("key"), documents[id].alias("id"), documents[text].alias("text"))
    asked = (
        items.where(F.col(text).isNotNull())
        .select(F.col(item_id).alias("item_id"), word_hashes(F.col(text)).alias("item"))
        .distinct()
        .withColumn("item_key", F.xxhash64("item_id", "item"))
    )
    asked = staged(asked, "decontamination")
    n = len(MASKS)
    wanted = asked.select("item_key", F.posexplode(seeds(F.col("item"))).alias("at", "seed")).where("seed IS NOT NULL")
    probes = texts.select("key", word_hashes(F.col("text")).alias("words")).select(
        "key", F.posexplode(seeds(F.col("words"))).alias("place", "seed")
    )
    hits = staged(
        probes.join(staged(wanted, "decontamination"), "seed")
        .select("key", "item_key", (F.floor(F.col("place") / n) - F.floor(F.col("at") / n)).cast("int").alias("shift"))
        .distinct(),
        "decontamination",
    )
    laid = texts.join(hits, "key").select("key", "id", "item_key", "shift", word_hashes(F.col("text")).alias("words"))
    best = best_stretch(F.col("item"), F.col("words"), F.col("shift"))
    found = laid.join(asked, "item_key").select("key", "id", "item_id", best.alias("found"))
    return found.where((F.col("found.best") >= evidence) | F.col("found.passage")).select("key", "id", "item_id", F.col("found.best").alias("evidence"))


def without_contaminated(
    documents: DataFrame, items: DataFrame, id: str = "doc_id", item_id: str = "item_id", text: str = "text",
    evidence: int = 9,
) -> DataFrame:
    """The rows of `documents` that share no passage with any item (see `contaminated`), with all their columns."""
    found = staged(verified(documents, items, id, item_id, text, evidence).select("key").distinct(), "decontamination")
    return documents.join(found, F.xxhash64(documents[id], documents[text]) == found["key"], "left_anti")
