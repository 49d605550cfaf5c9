"""Byte-level BPE through one encoding of each distinct word.

Texts are cut into words (chunks between spaces, which no token spans) that
keep their positions.  The distinct words of a block of texts are exchanged by
hash, so equal words of all blocks meet in one task and are encoded once.  The
token ids go back to their blocks, where the texts are put together again by
position.  Decoding looks every id up in the token-byte table.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.llm.text import read_documents, runs, space_chunks, text_bytes, tokenizer_file, totals, word_hashes

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_bytes(ranks: bytes) -> dict[bytes, int]:
    """The vocabulary of a rank file: base64 bytes and id on each line."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=token_bytes(ranks), special_tokens={})


@lru_cache(maxsize=2)
def _table(ranks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all tokens, and start and length of each by id."""
    words = token_bytes(ranks)
    lengths = np.zeros(max(words.values()) + 1, np.int64)
    for word, i in words.items():
        lengths[i] = len(word)
    data = b"".join(sorted(words, key=words.get))
    return np.frombuffer(data, np.uint8), np.cumsum(lengths) - lengths, lengths


def squeeze(values: np.ndarray) -> bytes:
    """Whole numbers below 2^32, compressed one byte of all of them after another."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 3)


def expand(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1)


PIECE = 1 << 16
"""Token ids that are decoded at once."""

BLOCKS = "block bigint, doc_ids array<bigint>, sizes array<int>, codes binary"
WORDS = "block bigint, part int, sizes binary, words binary"
ANSWERS = "block bigint, part int, sizes binary, ids binary"


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id and token ids of every text (null and empty texts have none).

    Rows stay rows, whatever their ids; other columns are left out.  The words
    of one block are bounded by the size of an Arrow batch, and a frequent
    word crosses the network once for each block at most.  ``docs`` is read
    twice and must give its rows in the same order, as stored tables do.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Each batch with its number, its distinct words by part, and the words of its texts."""
        base = TaskContext.get().partitionId() << 32
        for k, batch in enumerate(b for b in batches if b.num_rows):
            chunks, at = space_chunks(batch["text"])
            distinct = chunks.dictionary_encode()
            words = distinct.dictionary
            data, edges = text_bytes(words)
            part = (word_hashes(data, edges[:-1], edges[1:]) % np.uint64(parts)).astype(np.int32)
            yield base + k, batch, at, words, part, distinct.indices

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, _, words, part, _ in blocks(batches):
            order = np.argsort(part, kind="stable")
            present, first = np.unique(part[order], return_index=True)
            data, edges = text_bytes(words.take(pa.array(order)))
            ends = np.append(first, len(order))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(present), block)), pa.array(present, pa.int32()),
                pa.array([squeeze(np.diff(edges[a : b + 1])) for a, b in zip(ends, ends[1:])], pa.binary()),
                pa.array([zstandard.compress(data[edges[a] : edges[b]].tobytes(), 3) for a, b in zip(ends, ends[1:])], pa.binary()),
            ], names=["block", "part", "sizes", "words"])

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, batch, at, words, part, indices in blocks(batches):
            rank = np.empty(len(part), np.uint32)
            rank[np.argsort(part, kind="stable")] = np.arange(len(part))
            yield pa.RecordBatch.from_arrays([
                pa.array([block]), pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
                pa.array([np.diff(at)], pa.list_(pa.int32())), pa.array([squeeze(rank[indices.to_numpy()])], pa.binary()),
            ], names=["block", "doc_ids", "sizes", "codes"])

    def encode_words(table: pa.Table) -> pa.Table:
        lengths = [expand(x) for x in table["sizes"].to_pylist()]
        data = b"".join(zstandard.decompress(x) for x in table["words"].to_pylist())
        edges = np.concatenate(([0], np.cumsum(np.concatenate(lengths)))).astype(np.int64)
        words = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data)).dictionary_encode()
        encoder = _encoding(ranks)
        found = [encoder.encode_ordinary(w) for w in words.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
        starts, codes = np.cumsum(sizes) - sizes, words.indices.to_numpy()
        ends = np.cumsum([0, *map(len, lengths)])
        answers = [codes[a:b] for a, b in zip(ends, ends[1:])]
        return pa.table({
            "block": table["block"], "part": table["part"], "sizes": pa.array([squeeze(sizes[c]) for c in answers], pa.binary()),
            "ids": pa.array([squeeze(flat[runs(starts[c], sizes[c])]) for c in answers], pa.binary()),
        })

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = [np.zeros(0, np.uint32)]
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i].as_py() for c in ("doc_ids", "sizes", "codes", "answers")}
                answers = sorted(row["answers"] or (), key=lambda a: a["part"])
                sizes = np.concatenate(none + [expand(a["sizes"]) for a in answers]).astype(np.int64)
                flat = np.concatenate(none + [expand(a["ids"]) for a in answers])
                codes = expand(row["codes"])
                if len(codes) and codes.max() + 1 != len(sizes):
                    raise RuntimeError("the texts were read in another order the second time; store them first")
                lengths = sizes[codes]
                ids = flat[runs((np.cumsum(sizes) - sizes)[codes], lengths)].astype(np.int32)
                counts = totals(lengths, np.concatenate(([0], np.cumsum(row["sizes"]))).astype(np.int64))
                offsets = np.concatenate(([0], np.cumsum(counts)))
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
                ], names=["doc_id", "ids"])

    texts = docs.select("doc_id", "text")
    answers = texts.mapInArrow(words, WORDS).groupBy("part").applyInArrow(encode_words, ANSWERS)
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("part", "sizes", "ids")).alias("answers"))
    return texts.mapInArrow(positions, BLOCKS).join(answers, "block", "left").mapInArrow(assemble, "doc_id bigint, ids array<int>")


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """``tokens`` (doc_id, ids) with the bytes the ids stand for as ``decoded``.

    The token-byte table has one entry for each id of the vocabulary, so every
    task holds it and no row moves.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, starts, lengths = _table(ranks)
        for batch in batches:
            lists = batch["ids"]
            ids = lists.flatten().to_numpy()
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            pieces = np.array_split(ids, len(ids) // PIECE + 1)  # a position takes eight times its byte
            out = np.concatenate([data[runs(starts[piece], lengths[piece])] for piece in pieces])
            ends = np.concatenate(([0], np.cumsum(totals(lengths[ids], np.concatenate(([0], np.cumsum(counts)))))))
            decoded = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(out))])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists, decoded], names=["doc_id", "ids", "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(look_up, "doc_id bigint, ids array<int>, decoded binary")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    both = decode(encode(read_documents(spark, sf_dir, "doc_id", "text"), ranks), ranks)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
