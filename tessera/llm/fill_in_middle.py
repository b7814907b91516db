"""Turn texts into fill-in-the-middle examples, and back.

A text is cut into prefix, middle and suffix, which are put in another order
with a mark before each, so that a model learns to write the middle from what
stands around it.  One full match of `(unit)*` keeps every repetition of its
group: the number of units and the offsets of both cuts are read from it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tessera.llm.rows import packed, unpacked

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Pattern of a unit: cuts fall between code points.
CODE_POINT = r"(?s:.)"
#: Pattern of a unit: cuts fall after the white space that follows a word, or that starts the text.
WORD = r"\s*+\S++\s*+|\s++"


def draws(key: Column, seed: int = 1) -> list[Column]:
    """Four repeatable random numbers from 0 to 2^32 - 1 of a key; NULL keys count as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def cut(text: Column, first: Column, second: Column, unit: str = CODE_POINT) -> Column:
    """Struct `(n, prefix_units, middle_units, prefix, middle, suffix)` of a text cut at two random places.

    `n` counts the units of the text.  The cuts stand after `first % (n + 1)`
    and `second % (n + 1)` units, the smaller one first.  NULL counts as an
    empty text.  A text that is not made up of units is an error.
    """
    pattern = regex.compile(f"({unit})*")

    @pandas_udf("n long, prefix_units long, middle_units long, prefix string, middle string, suffix string")
    def parts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, firsts, seconds in batches:
            rows = []
            for t, a, b in zip(texts, firsts, seconds):
                t = t or ""
                ends = pattern.fullmatch(t).ends(1)
                n = len(ends)
                low, high = sorted((a % (n + 1), b % (n + 1)))
                start, stop = (ends[k - 1] if k else 0 for k in (low, high))
                rows.append((n, low, high - low, t[:start], t[start:stop], t[stop:]))
            yield pd.DataFrame(rows, columns=["n", "prefix_units", "middle_units", "prefix", "middle", "suffix"])

    return parts(text, first, second)


def fill_in_middle(
    df: DataFrame, key: str, text: str = "text", rate: int = 90, suffix_first: int = 20, seed: int = 1, unit: str = CODE_POINT
) -> DataFrame:
    """Add `n`, `form`, `prefix_units`, `middle_units` and `output`, the example made from the text, to every row.

    `rate` percent of the texts are rearranged, and of these `suffix_first`
    percent start with the suffix (form `spm`: suffix, prefix, middle), the
    others with the prefix (`psm`: prefix, suffix, middle).  The rest stays as
    it is (`plain`, with NULL as its prefix and middle counts), as do texts
    that are empty or hold one of the marks.  NULL texts count as empty.  The
    column `key` decides all draws, so rows with equal keys and texts give
    equal examples in every run.  Columns of `df` with the added names are
    replaced.  A task needs some 60 bytes for each unit of its longest text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    first, second, third, fourth = draws(F.col(key), seed)
    rows = packed(df, whole=whole, rearranged=third % 100 < rate, spm=fourth % 100 < suffix_first, parts=cut(whole, first, second, unit))
    marked = reduce(or_, (F.contains("whole", F.lit(m)) for m in (PREFIX, SUFFIX, MIDDLE)))
    plain = (F.col("whole") == "") | marked | ~F.col("rearranged")
    rows = rows.withColumn("form", F.when(plain, "plain").when(F.col("spm"), "spm").otherwise("psm"))
    prefix, suffix, middle = (F.concat(F.lit(m), f"parts.{c}") for m, c in ((PREFIX, "prefix"), (SUFFIX, "suffix"), (MIDDLE, "middle")))
    form = F.col("form")
    return unpacked(
        rows.select(
            "row",
            "parts.n",
            "form",
            F.when(form != "plain", F.col("parts.prefix_units")).alias("prefix_units"),
            F.when(form != "plain", F.col("parts.middle_units")).alias("middle_units"),
            F.when(form == "plain", F.col("whole"))
            .when(form == "spm", F.concat(suffix, prefix, middle))
            .otherwise(F.concat(prefix, suffix, middle))
            .alias("output"),
        ),
        "n",
        "form",
        "prefix_units",
        "middle_units",
        "output",
    )


def restore(output: Column, form: Column) -> Column:
    """The text an example was made from; NULL where `output` or `form` is NULL."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .when(form == "plain", output)
    )
