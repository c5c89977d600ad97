from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import DOCUMENTS, prose


def _documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", None, len(text)) for i, text in rows], DOCUMENTS).repartition(3)


def test_repeated_rows_leave_one_full_text(spark, scratch):
    # Made-up documents: a row delivered twice, copies without an id, and a
    # copy that shares its id with a different text.
    twice, nameless, copied, other = (prose(seed, 120) for seed in (40, 41, 42, 43))
    rows = [(1, twice), (1, twice), (None, nameless), (None, nameless), (2, copied), (3, copied), (3, other)]
    spark.createDataFrame([(0, prose(44, 30))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = _documents(spark, rows)
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, scratch)
    left = sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    assert left == sorted([(1, twice), (None, nameless), (2, copied), (3, other)], key=str)


def test_a_leak_removes_its_own_row_only(spark, scratch):
    # Made-up documents, two of them without an id and two with the same one.
    item = prose(50, 30)
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = [(None, prose(51, 60)), (1, prose(52, 60))]
    docs = _documents(spark, clean + [(None, f"{prose(53, 20)} {item}"), (1, f"{item} {prose(54, 20)}")])
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()
    assert {(r.doc_id, r.text) for r in left} == set(clean)
