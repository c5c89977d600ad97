"""Tagging toxic spans with a linear-chain conditional random field.

Only whole documents are labelled, so token labels are derived first: words
and word beginnings that occur in toxic documents far more often than in
others are evidence, and an evidence word of a toxic document is labelled
toxic. The field has two states (plain, toxic) over all words of a text. It
learns how far each grade of evidence is to be trusted, alone and beside other
evidence, and how toxic words follow each other. Forward-backward gives each
word's marginal probability. Words over a threshold are the offending spans,
and the expected number of toxic words of a document, calibrated on the
labels, is its score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.frames import id_and_text, stored, with_null_ids

WORD = re.compile(r"\w+")
# Word beginnings that count as evidence besides the whole word.
PREFIXES = (4, 5, 6)
# Grades of evidence: lower confidence bounds of the log odds ratio.
GRADES = (2.0, 3.0, 4.0, 5.0)
# Standard errors that the bound lies below the estimate.
CONFIDENCE = 2.0
# Labelled documents of each class that the model is fitted on.
MAX_LABELLED_PER_CLASS = 6_000
# As many of them teach the few potentials of the chain.
MAX_CHAINS_PER_CLASS = 1_000
# A word's kind is its grade and how many of its two neighbours are evidence.
KINDS = 3 * (len(GRADES) + 1)
# What the emissions of each kind are drawn to where the labels say little.
EXPECTED_EMISSION = np.repeat([-12.0, -1.0, 0.0, 1.0, 2.0], 3)
PENALTY = 0.1
FITTING_ROUNDS = 10
# Texts are put through the field together until they have this many words.
WORDS_AT_ONCE = 200_000


def evidence_keys(word: str) -> list[str]:
    return [word, *[f"{word[:n]}*" for n in PREFIXES if len(word) > n]]


class Grader(dict):
    """Grade (0: none) of a word in any case, found from its strongest evidence and remembered."""

    def __init__(self, evidence: dict[str, int]):
        self.evidence = evidence

    def __missing__(self, word: str) -> int:
        grade = max(self.evidence.get(key, 0) for key in evidence_keys(word.lower()))
        if len(self) < 300_000:
            self[word] = grade
        return grade

    def kinds(self, text: str) -> np.ndarray:
        """The kind of every word of the text."""
        grades = np.fromiter(map(self.__getitem__, WORD.findall(text)), np.int8)
        kinds = 3 * grades
        kinds[1:] += grades[:-1] > 0
        kinds[:-1] += grades[1:] > 0
        return kinds


def portions(texts: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """The texts in order, in lists of about ``WORDS_AT_ONCE`` words; a longer text is not cut."""
    portion, words = [], 0
    for text in texts:
        portion.append(text)
        words += len(text)
        if words >= WORDS_AT_ONCE:
            yield portion
            portion, words = [], 0
    if portion:
        yield portion


def messages(steps: np.ndarray, start: np.ndarray) -> np.ndarray:
    """``start`` carried through all steps (``2 x 2 x n``) in turn, scaled to a sum of 1 after each.

    The steps are laid out in about as many rows as columns. Multiplying out
    each row gives what enters the next one, and then all rows are walked side
    by side. The result is that of one walk from the first step to the last.
    """
    n = steps.shape[2]
    width = max(1, isqrt(n))
    rows = -(-n // width)
    filling = np.broadcast_to(np.eye(2)[:, :, None], (2, 2, rows * width - n))
    columns = np.concatenate([steps, filling], axis=2).reshape(2, 2, rows, width).transpose(3, 0, 1, 2).copy()
    whole = columns[0]
    for column in columns[1:]:
        whole = whole[:, :1] * column[0] + whole[:, 1:] * column[1]
        whole /= whole.max((0, 1))
    carried = np.empty((2, rows))
    for row in range(rows):
        carried[:, row] = start
        start = start @ whole[:, :, row]
        start = start / start.sum()
    found = np.empty((width, 2, rows))
    for position, column in enumerate(columns):
        carried = carried[0] * column[0] + carried[1] * column[1]
        carried /= carried.sum(0)
        found[position] = carried
    return found.transpose(1, 2, 0).reshape(2, -1)[:, :n]


@dataclass
class ChainField:
    """Potentials of the toxic state against the plain one.

    ``emission`` by kind of word, ``transition`` from state to state.
    """

    emission: np.ndarray
    transition: np.ndarray

    def marginals(self, texts: list[np.ndarray]) -> np.ndarray:
        """The probability of each pair (state before, own state) for every word of the texts in a row: ``2 x 2 x n``.

        Each text is a chain of its own and begins as if after a plain word.
        """
        kinds = np.concatenate(texts)
        if not len(kinds):
            return np.zeros((2, 2, 0))
        first = first_words(texts)
        own = np.exp(np.stack([np.zeros_like(self.emission), self.emission]))
        steps = (np.exp(self.transition)[:, :, None] * own)[:, :, kinds]
        # Whatever state the text before ended in, this one does not depend on it.
        steps[1, :, first] = steps[0, :, first]
        plain = np.array([1.0, 0.0])
        before = np.concatenate([plain[:, None], messages(steps, plain)[:, :-1]], axis=1)
        before[:, first] = plain[:, None]
        after = np.ones((2, len(kinds)))
        after[:, :-1] = messages(steps[:, :, :0:-1].transpose(1, 0, 2), np.ones(2))[:, ::-1]
        pairs = before[:, None] * steps * after
        return pairs / pairs.sum((0, 1))


def first_words(texts: list[np.ndarray]) -> np.ndarray:
    """Positions of the first words of the texts that have any, all words being in a row."""
    lengths = np.array([len(text) for text in texts])
    return (np.cumsum(lengths) - lengths)[lengths > 0]


def slope_and_curvature(
    field: ChainField, texts: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """How the log likelihood of the word labels changes with each potential, and how these changes do.

    The second is an estimate from each word by itself.
    """
    kinds, pairs = np.concatenate(texts), field.marginals(texts).reshape(4, -1)
    lengths = [len(text) for text in texts]
    weight = np.repeat(weight, lengths)
    labels = (kinds >= 3) & (np.repeat(toxic, lengths) == 1)
    before = np.concatenate([[False], labels])[:-1]
    before[first_words(texts)] = False
    seen = np.bincount(2 * before + labels, weight, 4)
    own_toxic = np.array([0.0, 1.0, 0.0, 1.0])
    surprise = weight * (labels - pairs[1] - pairs[3])
    slope = np.concatenate([np.bincount(kinds, surprise, KINDS), seen - (pairs * weight).sum(1)])
    curve = np.zeros((len(slope), len(slope)))
    for kind in np.unique(kinds):
        of_kind = kinds == kind
        weighted = pairs[:, of_kind] * weight[of_kind]
        spread = np.diag(weighted.sum(1)) - np.einsum("an,bn->ab", weighted, pairs[:, of_kind])
        curve[KINDS:, KINDS:] += spread
        curve[kind, KINDS:] = curve[KINDS:, kind] = spread @ own_toxic
        curve[kind, kind] = own_toxic @ spread @ own_toxic
    return slope, curve


def fit_field(sample: DataFrame) -> ChainField:
    """Climb the penalised likelihood of the word labels of ``sample`` (``toxic, weight, kinds``).

    Tasks add up slopes and curvature; only these sums, of one size for any
    sample, come back in each round.
    """
    expected = np.concatenate([EXPECTED_EMISSION, np.zeros(4)])
    size, values = len(expected), expected
    for _ in range(FITTING_ROUNDS):
        field = ChainField(values[:KINDS], values[KINDS:].reshape(2, 2))

        def add_up(batches: Iterator[pd.DataFrame], field: ChainField = field) -> Iterator[pd.DataFrame]:
            slope, curve = np.zeros(size), np.zeros((size, size))
            for batch in batches:
                done = 0
                for texts in portions(np.frombuffer(kinds, np.int8) for kinds in batch["kinds"]):
                    rows = batch.iloc[done : done + len(texts)]
                    more = slope_and_curvature(field, texts, rows["toxic"].to_numpy(), rows["weight"].to_numpy())
                    slope, curve = slope + more[0], curve + more[1]
                    done += len(texts)
            yield pd.DataFrame({"sums": [np.concatenate([slope, curve.ravel()])]})

        sums = np.sum([row["sums"] for row in sample.mapInPandas(add_up, "sums array<double>").collect()], axis=0)
        slope, curve = sums[:size] - PENALTY * (values - expected), sums[size:].reshape(size, size)
        # Neighbouring words vary together, which the curvature leaves out: go somewhat less far.
        move = np.linalg.solve(1.5 * curve + PENALTY * np.eye(size), slope)
        values = values + np.clip(move, -2, 2)
    return ChainField(values[:KINDS], values[KINDS:].reshape(2, 2))


@dataclass
class ToxicityModel:
    """What tasks need to score documents."""

    evidence: dict[str, int]
    field: ChainField
    slope: float
    intercept: float

    def score(self, expected: np.ndarray) -> np.ndarray:
        """Chance that a document with so many expected toxic words is labelled toxic."""
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log(expected + 0.05) + self.intercept, -30, 30)))


def toxic_words(field: ChainField, texts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """The marginal probability of the toxic state for every word, text by text."""
    for portion in portions(texts):
        toxic = field.marginals(portion)[:, 1].sum(0)
        yield from np.split(toxic, np.cumsum([len(text) for text in portion])[:-1])


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column) -> tuple[DataFrame, dict[int, int]]:
    """Texts of up to ``MAX_LABELLED_PER_CLASS`` documents of each class, and how many labelled ones there are."""
    known = labels.filter(usable & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    picked = [known.filter(F.col("toxic") == c).orderBy(order).limit(MAX_LABELLED_PER_CLASS) for c in (0, 1)]
    # Two bounded sets of ids: the documents' texts stay where they are.
    sample = id_and_text(docs).join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    return sample, totals


def find_evidence(sample: DataFrame) -> dict[str, int]:
    """Grade of each word and word beginning that marks toxic documents.

    Each has to occur in three toxic documents of the sample, so the sample bounds their number.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"]):
                keys = {key for word in set(WORD.findall(text)) for key in evidence_keys(word.lower())}
                seen[toxic].update(keys)
            keys = list(seen[0] | seen[1])
            yield pd.DataFrame({"key": keys, "plain": [seen[0][k] for k in keys], "toxic": [seen[1][k] for k in keys]})

    # Copies of one text are no further evidence.
    sample = sample.dropDuplicates(["text"])
    classes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    plain, toxic = F.col("plain") + 0.5, F.col("toxic") + 0.5
    odds = F.log(toxic / (classes.get(1, 0) + 1)) - F.log(plain / (classes.get(0, 0) + 1))
    found = (
        sample.select("text", "toxic")
        .mapInPandas(count, "key string, plain long, toxic long")
        .groupBy("key")
        .agg(F.sum("plain").alias("plain"), F.sum("toxic").alias("toxic"))
        .filter("toxic >= 3")
        .select("key", (odds - CONFIDENCE * F.sqrt(1 / toxic + 1 / plain)).alias("bound"))
        .filter(F.col("bound") >= GRADES[0])
    )
    return {row["key"]: int(np.searchsorted(GRADES, row["bound"], "right")) for row in found.collect()}


def fit(docs: DataFrame, labels: DataFrame, usable: Column) -> ToxicityModel:
    """Learn from the ``labels`` (``doc_id, toxic``) for which ``usable`` holds.

    Null labels are left out and a document labelled twice is toxic if any
    row says so. Without labels of both classes every score is the share of
    toxic labels, 0 if there are none.
    """
    sample, totals = labelled_sample(docs, labels, usable)
    if set(totals) != {0, 1}:
        constant = ChainField(np.full(KINDS, -30.0), np.zeros((2, 2)))
        return ToxicityModel({}, constant, 0.0, 30.0 if 1 in totals else -30.0)
    evidence = find_evidence(sample)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grader = Grader(evidence)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "kinds": [grader.kinds(text).tobytes() for text in batch["text"]]})

    def weight(most: int) -> Column:
        """How many labelled documents each of at most so many of its class stands for."""
        stands_for = {c: n / min(n, most) for c, n in totals.items()}
        return F.when(F.col("toxic") == 1, stands_for[1]).otherwise(stands_for[0]).alias("weight")

    encoded = stored(sample.select("toxic", "text").mapInPandas(encode, "toxic int, kinds binary"))
    chains = [encoded.filter(F.col("toxic") == c).limit(MAX_CHAINS_PER_CLASS) for c in (0, 1)]
    # Read in every round, and small: a few tasks are enough.
    chains = stored(chains[0].unionByName(chains[1]).repartition(8))
    field = fit_field(chains.select("*", weight(MAX_CHAINS_PER_CLASS)))

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = (np.frombuffer(kinds, np.int8) for kinds in batch["kinds"])
            yield batch[["toxic", "weight"]].assign(expected=[toxic.sum() for toxic in toxic_words(field, texts)])

    # Three numbers for each document of the bounded sample.
    rows = encoded.select("*", weight(MAX_LABELLED_PER_CLASS)).mapInPandas(expect, "toxic int, weight double, expected double").toPandas()
    slope, intercept = logistic(np.log(rows["expected"] + 0.05).to_numpy(), rows["toxic"].to_numpy(), rows["weight"].to_numpy())
    return ToxicityModel(evidence, field, slope, intercept)


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and intercept of a weighted logistic regression, by damped Newton steps."""
    design, values = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ values, -30, 30)))
        gradient = design.T @ (weight * (y - p)) - 0.1 * values
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        move = np.linalg.solve(curve, gradient)
        values = values + move / max(1.0, float(np.abs(move).max()))
    return float(values[0]), float(values[1])


def tag(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id, score, spans``: the document score and the offending character ranges.

    Null and empty texts get the lowest score and no spans. Whole texts are
    read, repeated rows are scored each, other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        grader = Grader(model.evidence)
        for batch in batches:
            expected, spans = [], []
            for text, toxic in zip(batch["text"], toxic_words(model.field, map(grader.kinds, batch["text"]))):
                expected.append(toxic.sum())
                hits = set(np.flatnonzero(toxic >= threshold).tolist())
                words = enumerate(WORD.finditer(text)) if hits else ()
                spans.append([{"start": m.start(), "end": m.end()} for i, m in words if i in hits])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(np.array(expected)), "spans": spans})

    schema = "doc_id long, score double, spans array<struct<start: int, end: int>>"
    return with_null_ids(id_and_text(docs).mapInPandas(score, schema))
