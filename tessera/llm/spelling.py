"""Group spelling variants: rare words one character away from a far more frequent one.

Every word gets an end mark and is written in all its rotations.  Two words
that differ in one character share the rotation that ends with it, up to that
character, and a word that lacks the character has just this string as a whole
rotation.  Once the rotations are sorted, near words therefore stand in one
range, whose length the alphabet bounds.  A scan of each range gives every
word the number of its near words there and the most frequent one, so pairs of
near words are never written out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import staged

#: Marks the end of a word within its rotations.
END = "\0"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"[A-Za-zÀ-ÿ]+"


def words_in(text: Column) -> Column:
    """All runs of Latin letters of a text in order, with A to Z in lower case; none for NULL."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(LETTERS), F.lit(0))


def count_words(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """`(word, n)` of the distinct words with enough characters and occurrences.

    `words` has one row per occurrence in its column `word`; its other columns
    are ignored.  NULL and words with the character U+0000 are left out.
    """
    word = F.col("word")
    usable = words.where((F.char_length(word) >= min_length) & ~F.contains(word, F.lit(END)))
    return usable.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def rotations(word: Column) -> Column:
    """Array of `(range, edited, inserted)` for a word.

    With `edited`, the word stands in the range of those that differ from it
    in the character that ends the rotation; `inserted` tells the first of a
    run of equal characters, whose removal gives the same word as that of the
    others.  Without `edited`, the range is a whole rotation.
    """
    length = F.char_length(word)

    def at(i: Column, skipped: int) -> Column:
        return F.concat(word.substr(i + 1 + skipped, length), F.lit(END), word.substr(F.lit(1), i))

    whole = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(at(i, 0).alias("range"), F.lit(False).alias("edited"), F.lit(False).alias("inserted")))
    differs = lambda i: (i == 0) | (word.substr(i + 1, F.lit(1)) != word.substr(i, F.lit(1)))
    edited = F.transform(
        F.sequence(F.lit(0), length - 1), lambda i: F.struct(at(i, 1).alias("range"), F.lit(True).alias("edited"), differs(i).alias("inserted"))
    )
    return F.concat(whole, F.when(length > 0, edited).otherwise(F.array().cast(whole_type())))


def whole_type() -> str:
    return "array<struct<range:string,edited:boolean,inserted:boolean>>"


def near_words(counted: DataFrame) -> DataFrame:
    """Add `n_near` and `nearest` to distinct words `(word, n)`.

    Two words are near if one inserted, removed or replaced character turns one
    into the other.  `nearest` is the near word with the largest `n`, the first
    in code-point order among equals, as a struct `(rank, word)` with the
    negative `n` as rank; NULL where there is none.
    """
    turned = counted.select("word", "n", F.explode(rotations(F.col("word"))).alias("r")).select("word", "n", "r.*")
    turned = turned.withColumn("entry", F.struct((-F.col("n")).alias("rank"), "word"))
    scan = Window.partitionBy("range").orderBy(F.desc("edited"), "entry")
    whole_range = scan.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    edited, inserted, entry = F.col("edited"), F.col("inserted"), F.col("entry")
    scanned = turned.select(
        "word",
        "n",
        edited,
        inserted,
        F.count(F.when(edited, 1)).over(whole_range).alias("n_edited"),
        F.count(F.when(inserted, 1)).over(whole_range).alias("n_inserted"),
        F.min(F.when(edited, entry)).over(whole_range).alias("best_edited"),
        F.min(F.when(inserted, entry)).over(whole_range).alias("best_inserted"),
        F.min(F.when(~edited, entry)).over(whole_range).alias("shorter"),
        F.lead(F.when(edited, entry)).over(scan).alias("following"),
    )
    best = F.col("best_edited")
    replaced = F.when(best["word"] == F.col("word"), F.col("following")).otherwise(best)
    shorter = F.when(inserted, F.col("shorter"))
    found = scanned.select(
        "word",
        "n",
        F.when(edited, F.col("n_edited") - 1 + shorter.isNotNull().cast("int")).otherwise(F.col("n_inserted")).alias("n_near"),
        F.when(edited, F.when(replaced.isNull() | (shorter < replaced), shorter).otherwise(replaced)).otherwise(F.col("best_inserted")).alias("nearest"),
    )
    return found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), F.min("nearest").alias("nearest"))


def follow(forms: DataFrame) -> DataFrame:
    """`(word, root)` for links `(word, form)` without circles: where the links from each word end.

    Every round doubles the number of links followed, so a chain takes rounds
    in the logarithm of its length.
    """
    roots = staged(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling")


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, factor: int = 5) -> DataFrame:
    """`(word, form, root, n, n_near, form_n)`: the more usual spelling of each distinct word.

    `words` has one row per occurrence in its column `word`; see `count_words`
    for those that count.  The form of a word is its most frequent near word,
    the first in code-point order among equals, if it is at least `factor`
    (2 or more) times as frequent, else NULL.  `root` is the last word when
    forms are followed from the word, which may be the word itself.
    """
    near = near_words(count_words(words, min_length, min_count))
    usual = -F.col("nearest.rank") >= factor * F.col("n")
    near = staged(
        near.select("word", F.when(usual, F.col("nearest.word")).alias("form"), "n", "n_near", F.when(usual, -F.col("nearest.rank")).alias("form_n")),
        "spelling",
    )
    roots = follow(near.where(F.col("form").isNotNull()))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
