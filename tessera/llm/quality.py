"""Document quality by pairwise ranking.

A Bradley-Terry model gives each document a score such that the chance of one
being preferred to another is the logistic function of their difference.  The
scores are linear in measurements of the text; they are learnt by logistic
loss on feature differences of preferred and rejected documents.  A document
is accepted from the quantile of the learnt scores at which the rejected share
of the sample ends.

Measurements are taken where the data lie; only those of a bounded sample of
labelled documents reach the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Classes of bytes whose shares are measured.
BYTES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digits": b"0123456789",
    "blank": b" \t",
    "lines": b"\r\n",
    "stops": b".,;:",
    "marks": b"!?",
    "quotes": b"'\"()-",
    "bars": b"|/\\_[]{}<>=~`^",
    "symbols": b"#$%&*+@",
}
N_FEATURES = 2 * (len(BYTES) + 7) + 1


def byte_classes() -> np.ndarray:
    """A 256 x classes table of memberships; the last class holds bytes of non-ASCII letters."""
    table = np.zeros((256, len(BYTES) + 1))
    for k, members in enumerate(BYTES.values()):
        table[list(members), k] = 1
    table[128:, -1] = 1
    return table


def measure(text: str | None, classes: np.ndarray) -> np.ndarray:
    """Shares of byte classes, repetition of words and lines, word length and text length, with their roots."""
    raw = (text or "").encode()
    n = max(len(raw), 1)
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ classes / n
    words = raw.split()
    counts = Counter(words)
    lines = [x for x in raw.splitlines() if x.strip()]
    n_words = max(len(words), 1)
    more = [
        len(counts) / n_words,
        max(counts.values(), default=0) / n_words,
        sum(a == b for a, b in zip(words, words[1:])) / n_words,
        len(set(lines)) / max(len(lines), 1),
        min(len(raw) / n_words / 32, 1),
        min(np.log1p(len(raw)) / 16, 1),
    ]
    x = np.concatenate([shares, more])
    return np.concatenate([x, np.sqrt(x), [not words]])


def features(text: Column) -> Column:
    """Measurements of whole texts as an array of doubles; NULL is measured as an empty text."""

    @pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        classes = byte_classes()
        for texts in batches:
            yield pd.Series([measure(t, classes) for t in texts], dtype=object)

    return measured(text)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the measurements, the accepted score and the slope that turns distances from it into chances."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    slope: float

    def score(self, text: Column) -> Column:
        """Quality from 0 to 1 of whole texts; 0.5 and more is accepted."""

        @pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            classes = byte_classes()
            for texts in batches:
                x = np.stack([measure(t, classes) for t in texts]) if len(texts) else np.empty((0, len(self.weights)))
                raw = (x - self.centre) / self.scale @ self.weights
                yield pd.Series(1 / (1 + np.exp(-np.clip(self.slope * (raw - self.threshold), -500, 500))))

        return scores(text)


def fit_ranking(x: np.ndarray, preferred: np.ndarray, pairs: int = 40_000, seed: int = 0) -> QualityModel:
    """Learn from measurements `x` and the flag `preferred` of each row.

    Without documents of both kinds there is nothing to rank: all then score
    0.5 or more, except where every sampled document was rejected.
    """
    good, bad = np.flatnonzero(preferred), np.flatnonzero(~preferred)
    if not len(good) or not len(bad):
        none = np.zeros(x.shape[1] if x.ndim == 2 else N_FEATURES)
        return QualityModel(none, none + 1, none, 1.0 if len(bad) else 0.0, 1.0)
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = (x - centre) / scale
    rng = np.random.default_rng(seed)
    difference = z[rng.choice(good, pairs)] - z[rng.choice(bad, pairs)]
    w = np.zeros(z.shape[1])
    ridge = 1e-3 * pairs * np.eye(len(w))
    for _ in range(30):  # Newton steps on the logistic loss of the differences
        p = 1 / (1 + np.exp(np.clip(difference @ w, -500, 500)))  # chance given to the wrong order
        step = np.linalg.solve((difference * (p * (1 - p))[:, None]).T @ difference + ridge, difference.T @ p - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    raw = z @ w
    threshold = float(np.quantile(raw, len(bad) / len(raw)))
    slope = 1 / max(float(np.std(raw)), 1e-6) * 2
    return QualityModel(centre, scale, w, threshold, slope)


def learn_quality(
    documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality",
    max_rows: int = 12_000,
) -> QualityModel:
    """Fit on at most `max_rows` labelled documents, chosen by a hash of their id.

    Rows with a NULL id or label and labels without a document are not used;
    repeated rows count as often as they occur.
    """
    chosen = (
        labels.where(F.col(id).isNotNull() & F.col(label).isNotNull())
        .select(F.col(id).alias("key"), (F.col(label) > 0).alias("preferred"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(max_rows)
    )
    texts = documents.select(F.col(id).alias("key"), F.col(text).alias("text"))
    rows = texts.join(F.broadcast(chosen), "key").select("preferred", features(F.col("text")).alias("x"))  # bounded by max_rows
    sample = rows.toPandas()
    x = np.array(sample["x"].tolist()) if len(sample) else np.empty((0, N_FEATURES))
    return fit_ranking(x, sample["preferred"].to_numpy(bool))
