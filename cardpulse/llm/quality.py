"""Scoring document quality with a kernel ridge classifier on text statistics.

Each text is summarised by a few statistics of its characters, words and
lines. Random Fourier features approximate a Gaussian kernel over them, so a
linear ridge fit in that space separates classes that no single threshold
does. Every partition adds up its share of the normal equations; only the
sums, whose size depends on the number of features alone, reach the driver.
Isotonic regression on held-back labels turns the fitted values into
probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.frames import id_and_text, stored, with_null_ids

N_STATISTICS = 18
N_FEATURES = 256
RIDGE = 1e-3
# Fitted values are rounded to this step before calibration, so that the
# calibration table has a bounded number of rows.
CALIBRATION_STEP = 0.002
SYMBOLS = np.frombuffer(b"#$%&*+/<=>@[\\]^_{|}~", np.uint8)
STOPS = np.frombuffer(b".,;:?!'\"()-", np.uint8)


def text_statistics(text: str) -> list[float]:
    """Statistics of one text, none of which depends on its language; zeros for an empty one."""
    words = text.split()
    if not words:
        return [0.0] * N_STATISTICS
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size, n = raw.sum(), len(words)
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    upper = raw[65:91].sum()
    return [
        np.log1p(n),
        np.log(size / n),
        upper / size,
        upper / max(1, raw[97:123].sum() + upper),
        raw[48:58].sum() / size,
        raw[SYMBOLS].sum() / n,
        raw[STOPS].sum() / n,
        raw[33] / n,
        raw[124] / n,
        raw[128:].sum() / size,
        len(counts) / n,
        len(counts) / n**0.8,
        counts.most_common(1)[0][1] / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        sum(len(word) == 1 for word in words) / n,
        len(set(lines)) / len(lines),
        np.log(n / len(lines)),
        max(map(len, words)) ** 0.5 / 10,
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``statistics`` of its whole text."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "statistics": [text_statistics(t) for t in batch["text"]]})

    return id_and_text(docs).mapInPandas(summarise, "doc_id long, statistics array<double>")


@dataclass
class QualityModel:
    """A fitted classifier; its size does not depend on the data."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    known: np.ndarray
    chances: np.ndarray

    # The same random directions in every process.
    @staticmethod
    def features(statistics: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(7)
        directions = rng.normal(scale=(2 * N_STATISTICS) ** -0.5, size=(N_STATISTICS, N_FEATURES))
        phases = rng.uniform(0, 2 * np.pi, N_FEATURES)
        standard = np.clip((statistics - centre) / scale, -6, 6)
        waves = np.sqrt(2 / N_FEATURES) * np.cos(standard @ directions + phases)
        return np.hstack([waves, np.ones((len(waves), 1))])

    def values(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics, self.centre, self.scale) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated chance of label 1; the fitted value decides between equal chances."""
        values = self.values(statistics)
        chance = np.interp(values, self.known, self.chances)
        return 0.999 * chance + 0.001 * np.clip(values / 2 + 0.25, 0, 1)


def isotonic(values: np.ndarray, positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rising chances closest to ``positives / counts`` for rising ``values`` (adjacent violators pooled)."""
    blocks: list[list[float]] = []
    for positive, count in zip(positives, counts):
        blocks.append([positive, count, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            positive, count, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + positive, blocks[-1][1] + count, blocks[-1][2] + n]
    return np.concatenate([np.full(int(n), positive / count) for positive, count, n in blocks])


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.empty((0, N_STATISTICS))


def fit(statistics: DataFrame, labels: DataFrame, usable: Column) -> QualityModel:
    """Learn ``labels`` (``doc_id, quality``) from document statistics where ``usable`` holds.

    Null labels are left out; a document labelled twice is good if any row
    says so. A fifth of the usable labels calibrates the scores. Without
    labels every score is one.
    """
    known = labels.filter(usable & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = stored(statistics.join(known, "doc_id").withColumn("_calibrates", F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0))

    moments = rows.select(F.posexplode("statistics").alias("i", "x")).groupBy("i").agg(F.avg("x"), F.stddev_pop("x"))
    centre, scale = np.zeros(N_STATISTICS), np.ones(N_STATISTICS)
    for i, mean, spread in moments.collect():
        centre[i], scale[i] = mean, max(spread, 1e-6)

    def normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((N_FEATURES + 1, N_FEATURES + 2))
        for batch in batches:
            x = QualityModel.features(_matrix(batch["statistics"]), centre, scale)
            total += x.T @ np.column_stack([x, batch["quality"].to_numpy()])
        yield pd.DataFrame({"i": range(len(total)), "sums": list(total)})

    def add_up(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": parts["i"][:1], "sums": [np.sum(parts["sums"].to_list(), axis=0)]})

    schema = "i int, sums array<double>"
    sums = rows.filter("NOT _calibrates").select("statistics", "quality").mapInPandas(normal_equations, schema)
    total = np.zeros((N_FEATURES + 1, N_FEATURES + 2))
    for i, values in sums.groupBy("i").applyInPandas(add_up, schema).collect():
        total[i] = values
    gram, moment = total[:, :-1], total[:, -1]
    weights = np.linalg.solve(gram + RIDGE * max(gram[-1, -1], 1) / N_FEATURES * np.eye(len(gram)), moment)
    model = QualityModel(centre, scale, weights, np.array([0.0]), np.array([1.0]))

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            steps = np.round(model.values(_matrix(batch["statistics"])) / CALIBRATION_STEP)
            yield pd.DataFrame({"step": steps.astype(int), "quality": batch["quality"]})

    table = (
        rows.filter("_calibrates")
        .select("statistics", "quality")
        .mapInPandas(fitted, "step long, quality int")
        .groupBy("step")
        .agg(F.sum("quality").alias("good"), F.count("*").alias("n"))
        .orderBy("step")
        .toPandas()
    )
    if len(table):
        model.known = table["step"].to_numpy() * CALIBRATION_STEP
        model.chances = isotonic(model.known, table["good"].to_numpy(float), table["n"].to_numpy(float))
    return model


def score(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` (0 to 1, higher is better) of every row of statistics."""

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.scores(_matrix(batch["statistics"]))})

    return with_null_ids(statistics.mapInPandas(scores, "doc_id long, score double"))


def quality_scores(docs: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """Score every document of ``docs`` with a classifier learnt from the usable ``labels``.

    Null and empty texts are scored by their (zero) statistics, repeated rows
    each, other columns are left out, an empty table gives no rows.
    """
    statistics = stored(document_statistics(docs))
    return score(statistics, fit(statistics, labels, usable))
