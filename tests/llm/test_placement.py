"""Shards, page rules and vector search."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardpulse.llm import nearest, queries, sharding, url_filter


def test_shards_are_even_and_few_slots_move():
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.fill_table(names, 1009), sharding.fill_table(names[:-1], 1009)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.15 * 1009
    with pytest.raises(ValueError, match="not a prime"):
        sharding.fill_table(names, 1000)


def test_every_row_gets_a_shard(odd_documents):
    placed = sharding.assign_shards(odd_documents.withColumn("shard", F.lit("old")), "doc_id", ["a", "b"], 101)
    assert placed.count() == odd_documents.count() and placed.filter("shard NOT IN ('a', 'b')").count() == 0


def test_aliases_inherit_blocks_unless_allowed(spark):
    # Pages made up for the test.
    link = '<link rel="canonical" href="http://{}">'
    pages = [
        (1, "http://bad.com/x", ""),
        (2, "https://copy.net/a", link.format("bad.com/x")),
        (3, "https://copy.net/a#part", ""),
        (4, "http://other.net/", '<meta http-equiv="refresh" content="0; url=http://good.org/z">'),
        (5, "http://third.net/b", link.format("bad.com/y") + '<meta http-equiv="refresh" content="0;url=http://good.org/q">'),
        (6, "http://bad.com/y", ""),
        (7, "http://good.org/q", ""),
        (8, None, None),
        (9, "no scheme", None),
    ]
    rules = [url_filter.Rule("block", "bad.com/"), url_filter.Rule("allow", "org/")]
    judged = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    verdicts = {r.page_id: (r.rule, r.verdict) for r in judged.collect()}
    assert verdicts == {
        1: ("bad.com/", "block"), 2: (None, "block"), 3: (None, "block"), 4: (None, "allow"), 5: (None, "allow"),
        6: ("bad.com/", "block"), 7: ("org/", "allow"), 8: (None, "allow"), 9: (None, "allow"),
    }


def test_relative_links(spark):
    cases = [
        ("http://a.org/x/y?q", "z", "http://a.org/x/z"),
        ("http://a.org", "z?k=1#f", "http://a.org/z?k=1#f"),
        ("http://a.org/x/y", "/p", "http://a.org/p"),
        ("https://a.org/x", "//B.org/p", "https://B.org/p"),
        ("http://a.org/x/y/w", "../../../p/./q", "http://a.org/p/q"),
        ("http://a.org/x?q", "?k", "http://a.org/x?k"),
        ("http://a.org/x?q", "#f", "http://a.org/x?q"),
        ("http://a.org/x", "ftp://c.org/", "ftp://c.org/"),
        ("http://a.org/x", "mailto:someone", None),
        (None, "/p", None),
    ]
    rows = spark.createDataFrame(cases, "url string, target string, expected string")
    found = rows.select("target", "expected", url_filter.resolved(F.col("target"), F.col("url")).alias("found"))
    assert [(r.target, r.found) for r in found.collect()] == [(target, expected) for _, target, expected in cases]

    pages = [
        (1, "http://bad.com/p", ""),
        (2, "http://free.net/p", ""),
        (3, "http://free.net/q/r", '<link rel="canonical" href="//bad.com/p">'),
        (4, "http://free.net/q/s", '<link rel=canonical href="r">'),
    ]
    judged = url_filter.judge_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), [url_filter.Rule("block", "bad.com/")]
    )
    assert {r.page_id: r.verdict for r in judged.collect()} == {1: "block", 2: "allow", 3: "block", 4: "block"}


def test_vector_search_finds_nine_in_ten(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 32))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 32), (5002, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=10).toPandas()
    hits = 0
    for query in range(0, 3000, 50):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(found[found.query_id == query].vec_id))
    assert (found.groupby("query_id").size() == 10).all() and hits / 600 >= 0.9


def test_a_query_far_from_all_codes_widens_its_radius():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 256, (500, 4)).astype(np.uint8)
    index = nearest.MultiIndex(codes, radius=2)
    for code in rng.integers(0, 256, (20, 4)).astype(np.uint8):
        apart = np.unpackbits(codes ^ code, axis=1).sum(1)
        near = index.at_least(30, code)
        assert len(near) >= 30 and set(near) == set(np.flatnonzero(apart <= apart[near].max()))
    assert len(index.at_least(501, codes[0])) == 500


def test_vector_search_takes_shorter_vectors_and_the_largest_products(spark):
    rows = [(0, [1.0, 2.0, 3.0]), (1, [5.0]), (2, [0.0, 0.0, 1.0]), (3, [-1.0, -1.0]), (4, None), (5, [0.0]), (6, [1.0, None])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, F.col("vec_id") == 0, k=20).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 1, 5.0), (2, 2, 3.0), (3, 3, -3.0)]


def test_vector_search_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 400)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 20)
    vectors = np.random.default_rng(8).normal(size=(2000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 40 == 0, k=10).toPandas()
    hits = 0
    for query in range(0, 2000, 40):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(found[found.query_id == query].vec_id))
    assert (found.groupby("query_id").size() == 10).all() and hits / 500 >= 0.9


def test_placed_documents_keep_their_columns_and_can_be_read_back(spark, odd_documents, scratch):
    odd_documents.write.parquet(f"{scratch}/documents.parquet")
    placed = queries.shard_assignment(spark, scratch)
    assert placed.columns == [*odd_documents.columns, "shard_slot", "shard"]
    sharding.write_shards(placed, f"{scratch}/shards")
    written = spark.read.parquet(f"{scratch}/shards").select(placed.columns)
    assert sorted(written.collect(), key=str) == sorted(placed.collect(), key=str)
    assert sorted(written.select(odd_documents.columns).collect(), key=str) == sorted(odd_documents.collect(), key=str)
