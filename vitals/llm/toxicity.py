"""Toxicity by multiple-instance learning.

Only whole documents carry labels, but single sentences offend.  Each sentence
gets a score from its words, a document's score is the noisy-or of its
sentences, and the word weights are fitted so that the document scores match
the labels.  The sentence scores then show where the offence is.  What any
harmless sentence can score is background: it counts once for a document, and
only what a sentence scores beyond it enters the noisy-or.  So a document never
scores below its worst sentence, and a long text is not toxic for its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.llm.text import LOWER, portions, read_documents, text_bytes, totals, word_hashes, word_spans

SAMPLE = 4_000
"""Most training texts of each label."""
SAMPLE_BYTES = 16 << 20
"""Most bytes of all training texts of each label; scoring takes texts of any length."""
BACKGROUND = -np.log(0.8)
"""Harmless sentences score up to 0.2 (here as minus the log of what is left of one)."""
LEAST_TEXTS = 4
"""Training texts that must share a word before it gets a weight."""
PIECE = 1 << 19
"""Words that the fit takes at once, to keep the driver small."""
PORTION_BYTES = 1 << 20
"""Bytes of text that a task splits into words at once, to keep Python workers small."""
STEM = 5
"""Bytes of a word's beginning that count as a word too: insults are inflected."""

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), ord("'"), *range(0x80, 0x100)]] = True
_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


@dataclass
class Model:
    words: np.ndarray
    """Sorted hashes of the words that have a weight."""
    weights: np.ndarray
    bias: float


def sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, edges of all sentences, sentences before each text,
    hashes of each word and its stem, and how many of them lie before each sentence."""
    data, at = text_bytes(texts)
    edge = np.zeros(len(data) + 1, bool)
    edge[1:] = _ENDS[data]
    edge[at] = True
    edges = np.flatnonzero(edge)
    begin, end, _ = word_spans(_LETTERS[data], at)
    lower = LOWER[data]
    hashes = np.column_stack((word_hashes(lower, begin, end), word_hashes(lower, begin, np.minimum(end, begin + STEM))))
    return data, edges, np.searchsorted(edges, at), (hashes.reshape(-1) >> np.uint64(32)).astype(np.uint32), 2 * np.searchsorted(begin, edges)


def once(sentence: np.ndarray, word: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each word of a sentence once, so that repetition adds nothing."""
    return np.divmod(np.unique(sentence * words + word), max(1, words))


def softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def pooled(z: np.ndarray, per_text: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minus the log of 1 - P(toxic) for each text, from the counted ones of its
    sentences, and the share at which a small change of each sentence reaches it.

    The background is that of the worst sentence; ties share its change."""
    each = np.where(counted, softplus(z), 0.0)
    low, sizes = np.minimum(each, BACKGROUND), np.diff(per_text)
    background = np.zeros(len(sizes))
    if len(low):
        background[sizes > 0] = np.maximum.reduceat(low, per_text[:-1][sizes > 0])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    worst = counted & (each <= BACKGROUND) & (low == background[owner])
    ties = np.maximum(1, np.bincount(owner, worst, minlength=len(sizes)))
    return background + totals(each - low, per_text), np.where(each > BACKGROUND, 1.0, worst / ties[owner])


def fit(words: np.ndarray, at: np.ndarray, per_text: np.ndarray, toxic: np.ndarray, share: float, rounds: int = 150) -> Model:
    """Fit word weights to document labels.

    ``at`` divides the words into sentences and ``per_text`` the sentences into
    texts.  ``share`` is the share of toxic texts among all labelled ones, to
    which the sample is weighed back.  With no texts of one kind, every
    sentence scores by the share alone.
    """
    n = len(toxic)
    if not n or toxic.all() or not toxic.any():
        rate = float(np.clip(share, 1e-3, 0.999))
        return Model(np.zeros(0, np.uint32), np.zeros(0), float(np.log(rate / (1 - rate))))
    # Most words are too rare for a weight; drop them before anything is built on them.
    ordered = np.sort(words)
    last = np.flatnonzero(np.diff(ordered, append=~ordered[-1:]) != 0)
    known = ordered[last[np.diff(last, prepend=-1) >= LEAST_TEXTS]]
    del ordered, last
    table = np.append(known, np.uint32(2**32 - 1))
    found = []
    for a in range(0, len(words), PIECE):
        piece = words[a : a + PIECE]
        place = np.searchsorted(known, piece)
        used = np.flatnonzero(table[place] == piece)
        pair = once(np.searchsorted(at, a + used, side="right") - 1, place[used], len(table))
        found.append([x.astype(np.int32) for x in pair])
    sentence, code = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int32),) * 2
    del found
    owner = np.repeat(np.arange(n), np.diff(per_text))
    texts = np.zeros(len(table), np.int64)
    edges = np.searchsorted(sentence, np.append(per_text[:-1:100], per_text[-1]))
    for a, b in zip(edges, edges[1:]):  # a hundred texts at a time
        texts += np.bincount(np.unique(code[a:b].astype(np.int64) * n + owner[sentence[a:b]]) // n, minlength=len(table))
    frequent = texts >= LEAST_TEXTS
    frequent[-1] = False
    place = np.cumsum(frequent) - 1
    used = frequent[code]
    known, sentence, code = table[frequent], sentence[used].astype(np.int32), place[code[used]].astype(np.int32)
    cost = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean())) / n
    weights, bias = np.zeros(len(known) + 1), -4.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    weights[-1] = bias
    pieces = [(sentence[a : a + PIECE], code[a : a + PIECE]) for a in range(0, len(code), PIECE)]
    for step in range(1, rounds + 1):
        z = np.full(len(at) - 1, weights[-1])
        for own, word in pieces:
            sums = np.bincount(own - own[0], weights[word])
            z[own[0] : own[0] + len(sums)] += sums
        total, reach = pooled(z, per_text, np.ones(len(z), bool))
        pull = np.where(toxic, -1 / np.expm1(np.clip(total, 1e-6, 500)), 1.0) * cost
        slope = pull[owner] * reach / (1 + np.exp(-np.clip(z, -500, 500)))
        gradient = np.append(np.zeros(len(known)), slope.sum())
        for own, word in pieces:
            gradient[:-1] += np.bincount(word, slope[own], minlength=len(known))
        gradient[:-1] += 2e-5 * np.sign(weights[:-1]) + 2e-5 * weights[:-1]
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    telling = np.abs(weights[:-1]) > 0.02
    return Model(known[telling], weights[:-1][telling], float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> Model:
    """Fit a model on a bounded sample of the labelled texts.

    At most :data:`SAMPLE` texts of each label, chosen by a hash of doc_id, come
    to the driver as word hashes: those of any length that fit into
    :data:`SAMPLE_BYTES` together.  ``usable`` limits the labels that may be
    learnt.  Labels that are null, or whose document is missing, are left out.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null")
    known = (known if usable is None else known.where(usable)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    picked = [
        known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for kind in (0, 1)
    ]
    texts = docs.select("doc_id", "text").where("text is not null")
    sizes = texts.select("doc_id", F.octet_length("text").alias("size")).join(
        F.broadcast(picked[0].union(picked[1])), "doc_id")  # two bounded samples of ids
    room, chosen = [SAMPLE_BYTES] * 2, []
    for doc_id, kind, size in sizes.groupBy("doc_id", "toxic").agg(F.sum("size")).orderBy(F.xxhash64("doc_id"), "doc_id").collect():
        if size <= room[kind]:
            room[kind] -= size
            chosen.append((doc_id, kind))
    sample = texts.join(F.broadcast(docs.sparkSession.createDataFrame(chosen, "doc_id bigint, toxic int")), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(a, z - a) for b in batches for a, z in portions(b["text"], PORTION_BYTES)):
            _, _, per_text, words, at = sentences(batch["text"])
            spans = list(zip(per_text[:-1], per_text[1:]))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["toxic"], pa.array([words[at[a] : at[b]].tobytes() for a, b in spans], pa.binary()),
                pa.array([np.diff(at[a : b + 1]).astype(np.int32).tobytes() for a, b in spans], pa.binary()),
            ], names=["doc_id", "toxic", "words", "sizes"])

    rows = sample.mapInArrow(features, "doc_id bigint, toxic int, words binary, sizes binary").toArrow()
    order = pc.sort_indices(rows["doc_id"]).to_pylist()
    words = np.concatenate([np.zeros(0, np.uint32), *(np.frombuffer(rows["words"][i].as_buffer(), np.uint32) for i in order)])
    sizes = [np.frombuffer(rows["sizes"][i].as_py(), np.int32) for i in order]
    at = np.concatenate(([0], np.cumsum(np.concatenate([np.zeros(0, np.int32), *sizes]))))
    per_text = np.concatenate(([0], np.cumsum([len(s) for s in sizes]))).astype(np.int64)
    toxic = rows["toxic"].to_numpy()[order].astype(bool)
    del rows  # the fit needs the memory
    pa.default_memory_pool().release_unused()
    return fit(words, at, per_text, toxic, counts.get(1, 0) / max(1, sum(counts.values())))


def scored(texts: pa.Array, model: Model) -> tuple[pa.Array, pa.Array]:
    """Score and offending sentences of each text."""
    parts = [_scored(texts.slice(a, b - a), model) for a, b in portions(texts, PORTION_BYTES)]
    scores, offending = zip(*parts)
    return pa.concat_arrays(scores), pa.concat_arrays(offending)


def _scored(texts: pa.Array, model: Model) -> tuple[pa.Array, pa.Array]:
    table, weights = np.append(model.words, np.uint32(2**32 - 1)), np.append(model.weights, 0.0)
    data, edges, per_text, words, at = sentences(texts)
    place = np.searchsorted(table[:-1], words)
    known = np.flatnonzero(table[place] == words)
    sentence, word = once(np.searchsorted(at, known, side="right") - 1, place[known], len(table))
    z = np.bincount(sentence, weights[word], minlength=len(at) - 1) + model.bias
    worded = np.diff(at) > 0
    scores = -np.expm1(-pooled(z, per_text, worded)[0])
    scores[totals(worded, per_text) == 0] = -np.expm1(-softplus(np.float64(model.bias)))
    bad = np.flatnonzero((z >= 0) & worded)
    found = pa.array([data[edges[i] : edges[i + 1]].tobytes().decode().strip() for i in bad], pa.string())
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(bad, per_text), pa.int32()), found)
    return pa.array(np.clip(scores, 0, 1)), lists


def clean(docs: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``limit``.

    Null and empty texts score as one without known words, so they stay unless
    that alone reaches the limit.  Columns may have any names and hold nulls."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column([c.lower() for c in batch.schema.names].index("text"))
            yield batch.filter(pc.less(scored(texts, model)[0], limit))

    return docs.mapInArrow(rows, docs.schema)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score (0 to 1) and the offending sentences of every text.

    Null and empty texts have no sentence and score as one without known
    words.  A sentence offends when its own score is at least one half.  Rows
    stay rows, whatever their ids; other columns are left out.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *scored(batch["text"], model)], names=["doc_id", "score", "offending"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id bigint, score double, offending array<string>")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents by a model that never saw the held-out fifth."""
    docs = read_documents(spark, sf_dir, "doc_id", "text")
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out())
    return score(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
