"""Sharding, mixing and vector search."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitals.llm import mixing, sharding, vector_search


def test_shards_are_exact_and_gapless(spark, odd_docs, no_docs):
    rows = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("x").alias("slot")).repartition(5)
    found = sharding.shuffle_into_shards(rows, 4, seed=3, bucket_rows=60).collect()
    assert sorted(r.doc_id for r in found) == list(range(1003))
    for shard, size in enumerate((251, 251, 251, 250)):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(size))
    assert sharding.shuffle_into_shards(odd_docs, 16).count() == odd_docs.count()
    assert sharding.shuffle_into_shards(no_docs, 16).count() == 0


def test_shards_keep_their_sizes_where_files_are_short(spark):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 7)
    try:
        found = sharding.shuffle_into_shards(spark.range(0, 100, 1, 2), 4).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert sorted((r.shard, r.slot) for r in found) == [(s, i) for s in range(4) for i in range(25)]
    assert sorted(r.id for r in found) == list(range(100))


def test_texts_travel_into_the_shards(odd_docs, tmp_path, monkeypatch):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    dealt, shuffle = [], sharding.shuffle_into_shards
    monkeypatch.setattr(sharding, "shuffle_into_shards", lambda rows, *a: dealt.append(shuffle(rows, *a)) or dealt[0])
    found = sharding.shard_documents(odd_docs.sparkSession, str(tmp_path)).collect()
    texts = [(r.text or "").encode() for r in odd_docs.collect()]
    assert sorted((r.size, r.text_crc32) for r in found) == sorted((len(t) + 1, zlib.crc32(t)) for t in texts)
    assert sorted((r.text or "").encode() for r in dealt[0].collect()) == sorted(texts)


def test_matrix_has_the_right_sums():
    parts, buckets = np.array([5, 0, 17, 30]), np.array([13, 13, 13, 13])
    matrix = np.array([sharding.matrix_row(parts, buckets, p, 1) for p in range(4)])
    assert (matrix.sum(axis=1) == parts).all() and (matrix.sum(axis=0) == buckets).all() and (matrix >= 0).all()


def test_draws_follow_the_hypergeometric_law():
    draws = np.array([sharding.draw(np.array([6, 3, 3]), 4, np.random.default_rng(i)) for i in range(4000)])
    assert draws.mean(axis=0) == pytest.approx([2, 1, 1], abs=0.06)
    assert draws[:, 0].var() == pytest.approx(4 * 0.5 * 0.5 * 8 / 11, abs=0.06)


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([
        ("a", "en", "s1", 10), ("a", "en", "s2", 1000), ("a", "de", "s1", 1000), ("b", "en", "s3", 1000),
    ], "domain string, lang string, source string, tokens bigint")
    budgets = mixing.leaf_budgets(leaves, F.when(F.col("domain") == "b", 4).otherwise(F.when(F.col("lang") == "de", 2).otherwise(1)), 800, 1)
    # b has half of all weight; within a, German has half; s1 gives all it has and s2 takes the rest
    assert {(r.domain, r.lang, r.source): round(r.budget) for r in budgets.collect()} == {
        ("b", "en", "s3"): 400, ("a", "de", "s1"): 200, ("a", "en", "s1"): 10, ("a", "en", "s2"): 190}


def test_ancestors_help_when_siblings_cannot(spark):
    leaves = spark.createDataFrame([("a", "en", "s1", 10), ("a", "en", "s2", 20), ("b", "en", "s3", 1000)], "domain string, lang string, source string, tokens bigint")
    budgets = mixing.leaf_budgets(leaves, F.lit(1), 300, 2)
    assert {r.source: round(r.budget) for r in budgets.collect()} == {"s1": 20, "s2": 40, "s3": 240}


def test_mixture_takes_whole_epochs_and_a_prefix(spark, odd_docs, no_docs):
    rows = [(i, "x" * 40, "en", "small" if i < 50 else "large") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    mixed = mixing.mix(docs, F.lit("web"), F.lit(1), budget_share=0.2, epochs=4, seed=1)
    assert mixed.columns == [*docs.columns, "_epoch"]
    found = mixed.collect()
    uses = Counter(r.doc_id for r in found)
    assert Counter("small" if d < 50 else "large" for d in uses.elements()) == {"small": 100, "large": 100}
    assert all(uses[d] == 2 for d in range(50)) and max(uses[d] for d in range(50, 1000)) == 1
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix(docs.repartition(7), F.lit("web"), F.lit(1), 0.2, 4, 1).collect()))
    assert mixing.mix(odd_docs, F.lit("web"), F.lit(1)).count() > 0
    assert mixing.mix(no_docs, F.lit("web"), F.lit(1)).count() == 0


def brute(rows, asks, k):
    out = []
    for i, (a, x) in enumerate(rows):
        if asks(a):
            scores = sorted((-int(sum(p * q for p, q in zip(x, y))), b) for j, (b, y) in enumerate(rows) if j != i)
            out += [(a, r + 1, b, -s) for r, (s, b) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("count, spread", [(700, 40), (900, 2), (6, 40), (1, 9)])
def test_search_is_exact(spark, count, spread):
    rng = np.random.default_rng(count)
    centres = rng.integers(-spread, spread + 1, (9, 8))
    rows = [(i, (centres[i % 9] + rng.integers(-2, 3, 8)).tolist()) for i in range(count)]
    rows += rows[3:5]  # repeated rows find each other
    table = spark.createDataFrame(rows, "vec_id bigint, v array<bigint>").repartition(4)
    found = vector_search.top_k(table, F.col("vec_id") % 10 == 0, k=7)
    assert sorted(map(tuple, found.collect())) == brute(rows, lambda i: i % 10 == 0, 7)


def test_one_very_large_vector_changes_no_other_result(spark):
    rows = [(i, [-1, 3]) for i in range(30)] + [(1001, [2**27, 0])]  # the best rows of a query lie beside it
    table = spark.createDataFrame(rows, "vec_id bigint, v array<bigint>").coalesce(1)
    found = vector_search.top_k(table, F.col("vec_id") % 10 == 0, k=7)
    assert sorted(map(tuple, found.collect())) == brute(rows, lambda i: i % 10 == 0, 7)


def test_odd_vectors(spark):
    rows = [(None, [9.0, 9.0]), (1, [0.5, -0.01]), (2, None), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [None, 1.0]), (6, [1.0, 1.0]), (7, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    whole = vector_search.whole_vectors(table)
    assert {r.vec_id: r.v for r in whole.collect()} == {None: [576, 576], 1: [32, -1], 6: [64, 64], 7: []}
    assert {tuple(r) for r in vector_search.top_k(whole, F.lit(True), 1).collect()} == {(1, 1, 6, 1984), (6, 1, 1, 1984), (7, 1, 1, 0)}
    assert vector_search.top_k(whole.limit(0), F.lit(True)).count() == 0
