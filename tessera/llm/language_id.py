"""Language of texts from averaged embeddings of hashed subwords.

A text is the average of the embeddings of its letter trigrams, hashed into a
fixed number of rows, and a softmax over a linear map of that average gives
the languages.  Embeddings and map are trained together by stochastic gradient
descent in numpy.  As both are linear, a trained model needs only their
product: one row of language weights per hashed trigram.

Temperature and the lowest accepted probability are set on documents kept out
of the descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

BITS = 14
UNKNOWN = "und"


def letters() -> np.ndarray:
    """For each code point up to 65,535 whether it is a letter; those above are asked one by one."""
    return np.fromiter((chr(i).isalpha() for i in range(1 << 16)), bool, 1 << 16)


def trigrams(text: str | None, is_letter: np.ndarray) -> np.ndarray:
    """Hashed trigrams of the lower-cased words, each word between blanks; empty without a letter."""
    points = np.frombuffer(("  " + (text or "").lower() + "  ").encode("utf-32-le", "replace"), np.uint32)
    letter = is_letter[np.minimum(points, 0xFFFF)]
    high = np.flatnonzero(points > 0xFFFF)
    letter[high] = [chr(p).isalpha() for p in points[high].tolist()]
    points = np.where(letter, points, np.uint32(32))
    a, b, c = points[:-2], points[1:-1], points[2:]
    mixed = (a * np.uint32(0x9E3779B1)) ^ (b * np.uint32(0x85EBCA77)) ^ (c * np.uint32(0xC2B2AE3D))
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return (mixed >> np.uint32(32 - BITS))[letter[1:-1]]


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Language weights of each hashed trigram, and the lowest accepted probability."""

    languages: list[str]
    weights: np.ndarray
    lowest: float

    def predict(self, text: Column) -> Column:
        """Struct `(language, score, accepted)` for whole texts.

        Texts that are NULL or have no letter are `und` with score 0 and are
        never accepted.  `accepted` is false where the calibrated score is
        below the model's lowest accepted one.
        """

        @pandas_udf("language string, score double, accepted boolean")
        def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            is_letter = letters()
            for texts in batches:
                rows = []
                for t in texts:
                    grams = trigrams(t, is_letter)
                    if not len(grams) or not self.languages:
                        rows.append((UNKNOWN, 0.0, False))
                        continue
                    p = softmax(np.bincount(grams, minlength=1 << BITS) @ self.weights / len(grams))
                    best = int(p.argmax())
                    rows.append((self.languages[best], float(p[best]), bool(p[best] >= self.lowest)))
                yield pd.DataFrame(rows, columns=["language", "score", "accepted"])

        return predicted(text)


def fit_languages(
    grams: list[np.ndarray], counts: list[np.ndarray], languages: list[str], dimensions: int = 16, epochs: int = 12,
    wrong: float = 0.01, seed: int = 0,
) -> LanguageModel:
    """Train on the distinct trigrams of each document, their counts and its language.

    A fifth of the documents is kept for calibration: the temperature with
    the least log loss, and the lowest score at which at most a share `wrong`
    of the accepted documents is mistaken.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((1 << BITS, 0)), 1.0)
    y = np.array([names.index(x) for x in languages])
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (1 << BITS, dimensions))
    output = np.zeros((dimensions, len(names)))
    shares = [c / c.sum() for c in counts]
    order = rng.permutation(len(y))
    kept, used = order[: len(y) // 5], order[len(y) // 5 :]
    for epoch in range(epochs):
        rate = 2.0 * (1 - epoch / epochs)
        for i in rng.permutation(used):
            rows, share = grams[i], shares[i]
            mean = share @ embeddings[rows]
            error = softmax(mean @ output)
            error[y[i]] -= 1
            back = output @ error
            output -= rate * np.outer(mean, error)
            embeddings[rows] -= rate * np.outer(share, back)
    weights = embeddings @ output
    if not len(kept):
        return LanguageModel(names, weights, 0.0)
    logits = np.stack([shares[i] @ weights[grams[i]] for i in kept])
    loss = lambda t: -np.log(softmax(logits * t)[np.arange(len(kept)), y[kept]] + 1e-12).mean()
    sharpness = min(np.geomspace(0.1, 10, 41), key=loss)
    p = softmax(logits * sharpness)
    by_score = np.argsort(-p.max(axis=1))
    mistakes = np.cumsum(p.argmax(axis=1)[by_score] != y[kept][by_score]) / np.arange(1, len(kept) + 1)
    fine = np.flatnonzero(mistakes <= wrong)
    lowest = float(p.max(axis=1)[by_score][fine[-1]]) if len(fine) else 1.0
    return LanguageModel(names, weights * sharpness, lowest)


def learn_languages(
    documents: DataFrame, id: str = "doc_id", text: str = "text", language: str = "lang", max_rows: int = 3_000
) -> LanguageModel:
    """Fit on at most `max_rows` documents with a language, chosen by a hash of their id.

    NULL ids, languages and texts without letters are not used.  With no
    usable document every prediction is `und`.
    """
    known = documents.where(F.col(id).isNotNull() & F.col(language).isNotNull() & F.col(text).isNotNull())
    chosen = known.select(F.col(id).alias("key")).orderBy(F.xxhash64("key"), "key").limit(max_rows)
    texts = known.select(F.col(id).alias("key"), F.col(text).alias("text"), F.col(language).alias("language"))

    @pandas_udf("grams array<int>, counts array<int>")
    def bag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        is_letter = letters()
        for values in batches:
            found = [np.unique(trigrams(t, is_letter), return_counts=True) for t in values]
            yield pd.DataFrame({"grams": [g.astype("i4") for g, _ in found], "counts": [c.astype("i4") for _, c in found]})

    rows = texts.join(F.broadcast(chosen), "key").select("language", bag(F.col("text")).alias("bag"))  # bounded by max_rows
    sample = rows.select("language", "bag.*").where(F.size("grams") > 0).toPandas()
    return fit_languages(
        [np.asarray(g) for g in sample["grams"]], [np.asarray(c) for c in sample["counts"]], sample["language"].tolist()
    )
