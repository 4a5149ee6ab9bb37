"""A quality classifier: regularised quadratic discriminant analysis.

Each class is a normal distribution over transformed statistics of a text,
with its own covariance matrix shrunk towards the common one. A document's
score compares the two log densities, whose Mahalanobis distances come from
the inverted Cholesky factors computed once after the fit.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import quality_rules
from cartwheel.llm.workspace import Workspace

FEATURES = ("length", "symbols", "exclamations", "capitals", "repeats", "variety", "word_length", "stops", "digits")
#: Share of the common covariance, and of its mean variance, in each class's covariance.
POOLED, SPHERICAL = 0.1, 0.02
#: Log density differences are divided by this, as the statistics aren't independent of each other.
TEMPERATURE = 4.0


def statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``doc`` (the whole row) and :data:`FEATURES`, each of order one.

    Shares are taken under a square root, which spreads the small ones. An
    empty or null text has the statistics of no words: all 0.
    """
    rows = quality_rules.measured(docs, text_col)
    text, n = F.col("text"), F.greatest("n_words", F.lit(1))
    chars = F.greatest("word_chars", F.lit(1))
    count = quality_rules.count_characters
    share = lambda part, whole: F.sqrt(part / whole)
    return rows.select(
        "doc",
        (F.log1p("n_words") / 4).alias("length"),
        share(F.col("n_symbols"), n).alias("symbols"),
        share(count(text, "!"), n).alias("exclamations"),
        share(count(text, r"\p{Lu}"), chars).alias("capitals"),
        share(F.col("n_repeat_words"), n).alias("repeats"),
        share(F.col("n_distinct_words"), n).alias("variety"),
        (F.log1p(F.col("word_chars") / n)).alias("word_length"),
        share(count(text, ".?"), n).alias("stops"),
        share(count(text, r"\p{N}"), chars).alias("digits"),
    )


@dataclass(frozen=True)
class Discriminant:
    """Per class the log prior and normaliser, the mean and the inverted Cholesky factor."""

    offsets: tuple[float, float]
    means: tuple[np.ndarray, np.ndarray]
    whitening: tuple[np.ndarray, np.ndarray]

    def score(self) -> Column:
        """The chance of class 1 as a column over :data:`FEATURES`."""
        good, bad = self._log_density(1), self._log_density(0)
        return 1 / (1 + F.exp(F.greatest(F.lit(-500.0), F.least(F.lit(500.0), (bad - good) / TEMPERATURE))))

    def _log_density(self, k: int) -> Column:
        centred = [F.col(f) - float(m) for f, m in zip(FEATURES, self.means[k], strict=True)]
        squares = []
        for i, row in enumerate(self.whitening[k]):
            projected = reduce(Column.__add__, [centred[j] * float(row[j]) for j in range(i + 1)])
            squares.append(projected * projected)
        return F.lit(self.offsets[k]) - reduce(Column.__add__, squares) / 2


def fit(rows: DataFrame) -> Discriminant:
    """Fit to ``rows`` with :data:`FEATURES` and ``label`` (0 or 1).

    Only sums leave the executors. A class without rows gets the common
    distribution and the prior of half a row; without any rows every score
    is 0.5.
    """
    d = len(FEATURES)
    products = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(FEATURES) for b in FEATURES[: i + 1]]
    sums = {r[0]: r[1:] for r in rows.groupBy("label").agg(F.count("*"), *[F.sum(f) for f in FEATURES], *products).collect()}
    n, total, square = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for k in (0, 1):
        if k in sums:
            n[k], total[k] = sums[k][0], sums[k][1 : d + 1]
            square[k][np.tril_indices(d)] = sums[k][d + 1 :]
            square[k] += np.tril(square[k], -1).T
    moments = lambda n, s, q: (s / n, q / n - np.outer(s / n, s / n)) if n else (np.zeros(d), np.eye(d))
    common = moments(n.sum(), total.sum(axis=0), square.sum(axis=0))
    within = sum(n[k] * moments(n[k], total[k], square[k])[1] for k in (0, 1)) / n.sum() if n.sum() else np.eye(d)
    offsets, means, whitening = [], [], []
    for k in (0, 1):
        mean, own = moments(n[k], total[k], square[k]) if n[k] else common
        cov = (1 - POOLED) * own + POOLED * within
        cov = (1 - SPHERICAL) * cov + (SPHERICAL * np.trace(cov) / d + 1e-6) * np.eye(d)
        factor = np.linalg.cholesky(cov)
        prior = np.log((n[k] + 0.5) / (n.sum() + 1))
        offsets.append(float(prior - np.log(np.diag(factor)).sum()))
        means.append(mean)
        whitening.append(np.linalg.inv(factor))
    return Discriminant(tuple(offsets), tuple(means), tuple(whitening))


def scores(docs: DataFrame, labels: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` (the whole row) and ``score``, the chance that ``labels`` would mark it 1.

    ``labels`` has the id column and ``label``; null labels are ignored and
    of several labels of one id each counts. Only ids for which ``training``
    (a column over the id) is true are learned from. Every row of ``docs`` is
    scored, empty and null texts too.
    """
    rows = Workspace(docs.sparkSession, "quality").write(statistics(docs, text_col), "statistics")
    known = labels.where(training & F.col("label").isin(0, 1)).select(F.col(id_col).alias("id"), "label")
    learned = rows.withColumn("id", F.col("doc")[id_col]).join(known, "id")
    return rows.select("doc", fit(learned).score().alias("score"))
