"""Importance resampling towards a target distribution.

Words and pairs of neighbouring words are hashed into buckets.  How much more
frequent a bucket is among the target texts than among all documents is its
gain, and a document weighs as much as the mean gain of its features.  Adding
Gumbel noise to the weights and taking the highest sums draws documents without
return, each with a chance that follows its weight.

Texts are handled batch by batch with Arrow kernels: each distinct word and pair
of a batch is hashed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.llm.positions import positions
from vitals.llm.text import read_documents, stored, totals

BUCKETS = 10_000
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LEAST_WORDS = 20
"""Shorter texts are not drawn."""


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the words of all texts, how many words lie before each text, and
    the same for pairs of neighbouring words.  A null text has no words."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN_WORDS)
    parts = pc.list_flatten(lists)
    real = pc.not_equal(parts, "")  # a separator at either end leaves an empty part
    words = parts.filter(real).dictionary_encode()
    edges = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy())))
    at = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False))))[edges]

    code, known = words.indices.to_numpy().astype(np.int64), [w.encode() for w in words.dictionary.to_pylist()]
    hashes = np.array([crc32(w) for w in known], np.int64)
    inner = np.ones(len(code), bool)
    inner[at[1:][np.diff(at) > 0] - 1] = False  # the last word of a text has no right neighbour
    left = np.flatnonzero(inner)
    distinct, pair = np.unique(code[left] * len(known) + code[left + 1], return_inverse=True)
    first, second = np.divmod(distinct, max(1, len(known)))
    after = [b" " + w for w in known]
    joined = np.array([crc32(after[b], a) for a, b in zip(hashes[first].tolist(), second.tolist())], np.int64)
    return hashes[code] % BUCKETS, at, joined[pair] % BUCKETS, np.searchsorted(left, at)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features of all texts in each bucket; each task adds up its own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            words, _, pairs, _ = features(batch["text"])
            total += np.bincount(words, minlength=BUCKETS) + np.bincount(pairs, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target."""
    t_all, s_all = int(target.sum()) + BUCKETS, int(corpus.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for t, s in zip(target.tolist(), corpus.tolist())], np.int64)


def weighed(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight (the mean gain, rounded down; 0
    without features) of every text."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, at, pairs, pairs_at = features(batch["text"])
            n = np.diff(at) + np.diff(pairs_at)
            weight = (totals(gain[words], at) + totals(gain[pairs], pairs_at)) // np.maximum(1, n)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (np.diff(at), n, weight))], names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def gumbel(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the id (null: an empty one)."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least :data:`LEAST_WORDS` words
    towards the distribution of ``target``.

    Returns every row's doc_id, n_features, weight, score and rank in the draw
    (from 1; null where not drawn), ties to the smaller doc_id.  Repeated rows
    are rows of their own.  Other columns are left out; no documents, no rows.
    """
    gain = gains(bucket_counts(target), bucket_counts(docs))
    scored = weighed(docs, gain).withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed))
    scored = stored(scored.withColumn("able", F.col("n_words") >= LEAST_WORDS), "scores")
    drawn = scored.where("able").count() * percent // 100
    placed = positions(scored, F.desc("able"), F.desc("score"), F.asc("doc_id"))
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of all documents, drawn towards the benchmark texts."""
    return resample(read_documents(spark, sf_dir, "doc_id", "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
