"""Held-out accuracy of the document classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cardpulse.llm import quality, queries, toxicity
from tests.conftest import data_folder
from tests.llm.conftest import DOCUMENTS


def _accuracy(spark, scores, label):
    labels = spark.read.parquet(data_folder("sf0.1") + "/labels.parquet")
    rows = scores.filter("held_out").join(labels, "doc_id").toPandas()
    truth, ranks = rows[label] == 1, rows["score"].rank()
    area = (ranks[truth].sum() - truth.sum() * (truth.sum() + 1) / 2) / (truth.sum() * (~truth).sum())
    return area, (rows["predicted"] == rows[label]).mean()


def test_quality_on_held_out_labels(spark):
    area, right = _accuracy(spark, queries.quality_scores(spark, data_folder("sf0.1")), "quality")
    assert area > 0.97 and right > 0.95


def test_toxicity_on_held_out_labels(spark):
    area, right = _accuracy(spark, queries.toxicity_scores(spark, data_folder("sf0.1")), "toxic")
    assert area > 0.9 and right > 0.93


def test_odd_rows_and_missing_labels(spark, odd_documents):
    nobody = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    good = quality.quality_scores(odd_documents, nobody, F.lit(True))
    toxic = toxicity.tag(odd_documents, toxicity.fit(odd_documents, nobody, F.lit(True)))
    for scores in (good, toxic):
        values = np.array([r.score for r in scores.collect()])
        assert len(values) == odd_documents.count() and ((values >= 0) & (values <= 1)).all()
    assert quality.quality_scores(spark.createDataFrame([], DOCUMENTS), nobody, F.lit(True)).count() == 0


def test_spans_are_offsets_of_the_text_as_given(spark):
    # Made-up words; the dotted capital I is longer in lower case.
    field = toxicity.ChainField(np.repeat([-9.0, 0, 0, 0, 9.0], 3), np.zeros((2, 2)))
    model = toxicity.ToxicityModel({"grumb": 4}, field, 1.0, 0.0)
    text = "\u0130\u0130 calm GRUMB, calm"
    (row,) = toxicity.tag(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).collect()
    assert [text[s.start : s.end] for s in row.spans] == ["GRUMB"]


def test_marginals_match_summing_over_all_paths():
    rng = np.random.default_rng(4)
    field = toxicity.ChainField(rng.normal(size=toxicity.KINDS), np.array([[0.3, -0.2], [0.1, 0.7]]))
    texts = [rng.integers(0, toxicity.KINDS, n).astype(np.int8) for n in (7, 0, 1, 5)]
    toxic = list(toxicity.toxic_words(field, texts))
    assert [len(t) for t in toxic] == [7, 0, 1, 5]
    for kinds, found in zip(texts, toxic):
        total, summed = 0.0, np.zeros(len(kinds))
        for path in np.ndindex(*[2] * len(kinds)):
            weight = np.exp(sum(field.emission[k] for k, s in zip(kinds, path) if s))
            weight *= np.exp(sum(field.transition[a, b] for a, b in zip((0, *path), path)))
            total, summed = total + weight, summed + weight * np.array(path)
        assert np.allclose(found, summed / total)


def test_slopes_match_small_changes_of_the_likelihood():
    rng = np.random.default_rng(6)
    kinds, labels = np.array([0, 1, 3, 1, 8, 5], np.int8), np.array([0, 0, 1, 0, 1, 1])
    values = rng.normal(size=toxicity.KINDS + 4)

    def likelihood(values):
        def weight(path):
            return np.exp(values[kinds] @ path + sum(values[toxicity.KINDS + 2 * a + b] for a, b in zip((0, *path), path)))

        return np.log(weight(labels) / sum(weight(np.array(path)) for path in np.ndindex(*[2] * len(kinds))))

    field = toxicity.ChainField(values[: toxicity.KINDS], values[toxicity.KINDS :].reshape(2, 2))
    slopes, _ = toxicity.slope_and_curvature(field, [kinds], np.array([1]), np.array([1.0]))
    moves = np.eye(len(values)) * 1e-5
    assert np.allclose(slopes, [(likelihood(values + m) - likelihood(values - m)) / 2e-5 for m in moves], atol=1e-6)


def test_a_word_far_into_a_long_text_counts(spark):
    field = toxicity.ChainField(np.repeat([-20.0, 0, 0, 0, 9.0], 3), np.zeros((2, 2)))
    model = toxicity.ToxicityModel({"grumb": 4}, field, 1.0, 0.0)
    rows = [(1, "calm " * 300_000 + "grumb"), (2, "calm " * 300_000), (3, ""), (4, None)]
    scores = {r.doc_id: r for r in toxicity.tag(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert scores[1].score > 0.5 and [(s.start, s.end) for s in scores[1].spans] == [(1_500_000, 1_500_005)]
    assert max(scores[2].score, scores[3].score, scores[4].score) < 0.06
