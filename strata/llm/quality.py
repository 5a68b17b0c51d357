"""Quality scores by a regularised quadratic discriminant over statistics of whole texts.

Good and bad texts each get a normal distribution over a few statistics. Its covariance shrinks towards
the one both classes share, so that a class with few examples, or one whose texts never vary in some
statistic, stays usable. A text's score is the probability of the good class, from the difference of
the two log densities.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import table

SYMBOLS = re.compile(r"[^\w\s.,;:!?'\"()-]")
LETTER = re.compile(r"\w")
STATISTICS = ("words", "word length", "new words", "echoes", "symbols", "bare symbols", "digits", "capitals",
              "line length", "repeated lines")

# Weight of the covariance that both classes share, and the variance added to every statistic (their
# own is 1), so that none counts as impossible to vary.
SHARED = 0.3
RIDGE = 0.1
# Added to the size of a text when shares are taken: a capital in a text of one word says little.
MARGIN = 5


def text_statistics(text: str | None) -> tuple[float, ...]:
    """``STATISTICS`` of a whole text, on scales where ordinary texts spread evenly; null counts as empty.

    Shares are stretched near 0, where a few in a hundred make a difference.
    """
    text = text or ""
    words, lines = text.split(), [x for x in text.splitlines() if x.strip()]
    counts, n = Counter(words), len(words) + MARGIN
    return (
        math.log1p(len(words)),
        math.log1p(len(text) / max(1, len(words))),
        math.log(len(counts) + MARGIN) / math.log(n),
        math.sqrt(sum(map(str.__eq__, words, words[1:])) / n),
        math.sqrt(len(SYMBOLS.findall(text)) / (len(text) + MARGIN)),
        math.sqrt(sum(c for w, c in counts.items() if not LETTER.search(w)) / n),
        math.sqrt(sum(map(text.count, "0123456789")) / (len(text) + MARGIN)),
        math.sqrt(sum(c for w, c in counts.items() if w[0].isupper()) / n),
        math.log1p(len(text) / max(1, len(lines))),
        math.sqrt((len(lines) - len(set(lines))) / (len(lines) + MARGIN)),
    )


@dataclass(frozen=True)
class Discriminant:
    """Class distributions, ready for scoring. Without examples of both classes, ``rate`` is every score."""

    rate: float
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    classes: tuple[tuple[np.ndarray, np.ndarray, float], ...] = ()

    @classmethod
    def of(cls, counts: list[int], means: np.ndarray, covariances: np.ndarray) -> Discriminant:
        """From the moments of the bad and the good examples, in this order."""
        weights = np.array(counts) / max(1, sum(counts))
        if not all(counts):
            return cls(float(weights[1]) if sum(counts) else 0.5)
        centre = weights @ means
        pooled = np.tensordot(weights, covariances, 1)
        between = np.tensordot(weights, [np.outer(m - centre, m - centre) for m in means], 1)
        spread = np.sqrt(np.diag(pooled + between)) + 1e-9
        unit = np.outer(spread, spread)
        classes = []
        for mean, covariance, weight in zip(means, covariances, weights):
            mixed = ((1 - SHARED) * covariance + SHARED * pooled) / unit + RIDGE * np.eye(len(mean))
            factor = np.linalg.cholesky(mixed)
            level = math.log(weight) - np.log(np.diag(factor)).sum()
            classes.append(((mean - centre) / spread, np.linalg.inv(factor), level))
        return cls(float(weights[1]), centre, spread, tuple(classes))

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of statistics."""
        if not self.classes:
            return np.full(len(statistics), self.rate)
        x = (statistics - self.centre) / self.spread
        bad, good = (level - 0.5 * (((x - mean) @ inverse.T) ** 2).sum(axis=1) for mean, inverse, level in self.classes)
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def fit_quality(
    docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> Discriminant:
    """Class distributions from all labelled documents for which ``learn`` holds (it may read the id only).

    Labels are 1 for good and 0 for bad; others, null ones too, are ignored. Documents with equal
    statistics count once, so a text with very many copies does not make a class look narrow.
    """
    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics)

    marked = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("good")).where(F.col("good").isin(0, 1))
    # The join moves statistics, not texts.
    measured = docs.where(learn).select(F.col(id_col), statistics(text_col).alias("x"))
    points = measured.join(marked, id_col).select("good", "x").distinct()
    size = range(len(STATISTICS))
    pairs = [(i, j) for i in size for j in size if i <= j]
    at = [F.get("x", F.lit(i)) for i in size]
    rows = points.groupBy("good").agg(
        F.count("*").alias("n"), F.array(*[F.avg(x) for x in at]).alias("mean"),
        F.array(*[F.covar_pop(at[i], at[j]) for i, j in pairs]).alias("covariance"),
    ).collect()
    counts, means, covariances = [0, 0], np.zeros((2, len(size))), np.zeros((2, len(size), len(size)))
    for r in rows:
        counts[r.good], means[r.good] = r.n, r["mean"]
        for (i, j), value in zip(pairs, r.covariance):
            covariances[r.good, i, j] = covariances[r.good, j, i] = value
    return Discriminant.of(counts, means, covariances)


def quality_score(model: Discriminant, text: Column | str) -> Column:
    """A text's score from 0 (bad) to 1 (good). Null and empty texts are scored like any other."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_statistics(t) for t in texts]).reshape(-1, len(STATISTICS))))

    return score(text)


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of all documents, by id, whose labels are only for testing."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out quarter.

    A document is predicted good from a score of 0.7.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, table(spark, tables_dir, "labels"), ~held_out())
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
