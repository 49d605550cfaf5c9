"""Exact and near duplicates against plain comparisons of all pairs."""

import re
import uuid
from collections import defaultdict

import numpy as np
from vitals.llm import exact_dedup
from vitals.session import storage_root


def new_index(spark):
    return exact_dedup.DigestIndex(spark, f"{storage_root(spark)}/{uuid.uuid4().hex}/data", buckets=4)


def bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_longest_then_smallest_id_stays(odd_docs, spark):
    rows = exact_dedup.stored(exact_dedup.digests(odd_docs), "test")
    found = exact_dedup.decide(rows, new_index(spark)).collect()
    groups = defaultdict(list)
    for r in odd_docs.collect():
        groups[bare(r.text)].append(r)
    assert len(found) == odd_docs.count() and sum(r.kept for r in found) == len(groups)
    for r in found:
        group = groups[bare(r.text)]
        best = min(group, key=lambda g: (-len(g.text or ""), g.doc_id is None, g.doc_id or 0))
        assert (r.keep_id, r.group_size) == (best.doc_id, len(group))


def test_second_delivery_finds_the_first(spark):
    index = new_index(spark)
    first = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id bigint, text string")
    second = spark.createDataFrame([(3, "a  b "), (4, "d"), (5, "d")], "doc_id bigint, text string")
    assert {r.doc_id for r in exact_dedup.unique_documents(first, index).collect()} == {1, 2}
    assert [tuple(r) for r in exact_dedup.unique_documents(second, index).collect()] == [(4, "d")]
    assert index.known().count() == 3
    assert exact_dedup.unique_documents(second, index).count() == 0


def test_indexes_of_like_paths_stay_apart(spark):
    root = f"{storage_root(spark)}/{uuid.uuid4().hex}"
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id bigint, text string")
    for name in ("prod-a", "test-a"):
        index = exact_dedup.DigestIndex(spark, f"{root}/{name}/index/data", buckets=4)
        assert exact_dedup.unique_documents(docs, index).count() == 2


def test_rows_keep_their_columns(odd_docs, no_docs, spark):
    kept = exact_dedup.unique_documents(odd_docs, new_index(spark))
    assert kept.columns == odd_docs.columns and kept.count() == len({bare(r.text) for r in odd_docs.collect()})
    assert exact_dedup.unique_documents(no_docs, new_index(spark)).count() == 0


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows):
    """component_id of each row by comparing all sets with each other."""
    sets = [shingle_set(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))
