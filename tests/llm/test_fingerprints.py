"""Merkle fingerprints, importance resampling and whitening against plain versions."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from vitals.llm import importance, merkle, whitening
from vitals.llm.positions import positions


def test_positions_number_every_row(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 1000).alias("a"), "id").repartition(6)
    found = sorted(positions(rows, F.desc("a"), F.asc("id")).collect(), key=lambda r: r.place)
    assert [r.place for r in found] == list(range(5000))
    assert [(-r.a, r.id) for r in found] == sorted((-r.a, r.id) for r in found)


def edited(rows):
    """The edited copy of each text, for rows of distinct ids."""
    order = sorted(rows, key=lambda r: -r[0])
    out = {}
    for i, (doc_id, text) in enumerate(order):
        text, other = text or "", order[(i + 1) % len(order)][1] or ""
        k = len(text) // 3
        out[doc_id] = (text[: len(text) - k] + other[:k], order[(i + 1) % len(order)][0])
    return out


def test_edited_copies(spark, odd_docs, no_docs):
    rows = [(r.doc_id * 10**12, r.text) for r in odd_docs.collect() if r.doc_id is not None and r.score == r.doc_id]
    rows += [(i, "".join(f"{prose(i * 100 + k, 12)}.\n" + "\n" * (k % 4 == 3) for k in range(12))) for i in range(1, 40)]
    want, texts = edited(rows), {a: b or "" for a, b in rows}
    found = {r.doc_id: r for r in merkle.edited_copies(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)).collect()}
    assert len(found) == len(rows)
    for doc_id, (copy, following) in want.items():
        r = found[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(texts[doc_id]), hashlib.sha256(copy.encode()).hexdigest())
        assert (r.fingerprint == r.edited_fingerprint) == (copy == texts[doc_id]) == (r.first_edit is None)
        assert (r.near_next == 1) == (texts[following] == texts[doc_id])
    for i in range(2, 40):
        assert 0.5 < found[i].near_edited < 0.9 and found[i].near_next < 0.3
        assert found[i].first_edit.section in (2, 3)  # two thirds lie about where the last of three sections begins
    same = merkle.edited_copies(odd_docs)  # ids that are null or shared
    assert same.count() == odd_docs.count() and merkle.edited_copies(no_docs).count() == 0


def test_fingerprints_locate_edits(spark):
    text = "One. Two.\nThree.\n\nFour.\nFive. Six.\n"
    pairs = [(text, text), (text, text.replace("Six", "6")), (text, text.replace("Three", "3")), (text, text + "\nMore."), ("", "a")]
    a, b = (merkle.fingerprint(F.col(c)) for c in "ab")
    found = spark.createDataFrame(pairs, "a string, b string").select(merkle.first_edit(a, b).alias("edit"), merkle.likeness(a, b).alias("near")).collect()
    assert [r.edit and tuple(r.edit) for r in found] == [None, (2, 2), (1, 2), (2, 3), (1, 1)]
    assert [round(r.near, 2) for r in found] == [1, 0.83, 0.83, 0.92, 0]


def plain_draw(docs, target, percent, seed):
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    s, t = (Counter(b for text in texts for b in runs(text)[1]) for texts in ([d[1] for d in docs], target))
    big_s, big_t = s.total() + 10000, t.total() + 10000
    rows = []
    for doc_id, text in docs:
        words, found = runs(text)
        gain = sum(math.floor(1000 * math.log((t[b] + 1) * big_s / ((s[b] + 1) * big_t))) for b in found)
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = gain // len(found) if found else 0
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words >= 20])
    able = sorted((-r[3], r[0]) for r in rows if r[4])
    rank = {doc_id: i + 1 for i, (_, doc_id) in enumerate(able[: percent * len(able) // 100])}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


def test_draw_equals_a_plain_one(spark, odd_docs, no_docs):
    docs = [(r.doc_id, r.text) for r in odd_docs.collect() if r.doc_id is not None and r.score == r.doc_id]
    docs += [(1000 - i, prose(i, i)) for i in range(80)]
    target = [None, "", prose(3, 50), "river stone river stone", "don't Ünder-way 12"]
    frames = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(4), spark.createDataFrame([(t,) for t in target], "text string")
    assert sorted(map(tuple, importance.resample(*frames, percent=40, seed=3).collect()), key=lambda r: r[0]) == plain_draw(docs, target, 40, 3)
    assert importance.resample(odd_docs, frames[1]).count() == odd_docs.count()
    assert importance.resample(no_docs, frames[1]).count() == 0
    assert importance.resample(frames[0], no_docs).where("rank is not null").count() == sum(r[4] is not None for r in plain_draw(docs, [], 25, 7))


@pytest.mark.parametrize("spectrum", [
    [9, 7, 5, 3, 2, 1, 0.5, 0.2, 0.1, 0.05, 0.01, 0.001], [4] * 6, [5, 5, 5, 1, 1, 1, 1, 1, 1, 1, 1, 1], [3, 1e-3, 0, 0], [2], [1e8, 1, 1, 1, 0.5],
    list(np.linspace(1, 1.02, 30)), list(np.linspace(100, 1, 90))])
def test_leading_eigenvectors(spectrum):
    rng = np.random.default_rng(len(spectrum))
    turn = np.linalg.qr(rng.standard_normal((len(spectrum),) * 2))[0]
    v = turn @ np.diag(spectrum) @ turn.T
    v = (v + v.T) / 2
    values, vectors = whitening.leading(v, 8)
    want = np.array([x for x in sorted(spectrum, reverse=True) if x > 0][:8])
    assert values == pytest.approx(want, rel=1e-7, abs=1e-9 * want[0])
    assert np.abs(vectors.T @ vectors - np.eye(len(want))).max() < 1e-12
    assert np.abs(v @ vectors - vectors * values).max() < 1e-11 * want[0]


def test_inertia_counts():
    v = np.cov(np.random.default_rng(2).standard_normal((20, 60)))
    bands, values = whitening.tridiagonal(v), np.linalg.eigvalsh(v)
    assert [whitening.above(bands, s) for s in np.linspace(0, 3, 50)] == [int((values > s).sum()) for s in np.linspace(0, 3, 50)]


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    made = (rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12)) + 3).astype(np.float32)
    rows = [(i, v) for i, v in enumerate(made.tolist())] + [(None, made[0].tolist()), (7, made[7].tolist())]
    odd = [(400, None), (401, [float("nan")] * 12), (402, [None] * 12), (403, [float("inf")] * 12)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id bigint, embedding array<float>, n int").repartition(3)
    found = whitening.whiten(table).collect()
    x = np.array([[math.floor(1024 * float(c)) + 100000 for c in v] for _, v in rows])
    n, mean = len(x), x.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == n * 8 and {r.vec_id for r in found} == {r[0] for r in rows}
    for i in (0, 5, 299):
        mine = sorted((r for r in found if r.vec_id == i), key=lambda r: r.component)
        assert [r.component for r in mine] == list(range(1, 9))
        assert {r.deviation for r in mine} == {sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[i], x.sum(axis=0)))}
        assert [abs(r.whitened) for r in mine] == pytest.approx(np.abs((x[i] - mean) @ vectors / np.sqrt(values))[:8], rel=1e-7)
        assert [r.explained for r in mine] == pytest.approx(values[:8] / values.sum())
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9


def test_vectors_without_spread(spark):
    def whiten(rows):
        return whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()

    assert whiten([]) == whiten([(1, [1.0, 2.0])]) == whiten([(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == whiten([(1, [])]) == []
    assert {(r.vec_id, r.component, round(abs(r.whitened), 9)) for r in whiten([(1, [1.0, 2.0]), (2, [3.0])])} == {(1, 1, 1.0), (2, 1, 1.0)}
    assert {r.deviation for r in whiten([(1, [1e12]), (2, [-1e12])])} == {None}
