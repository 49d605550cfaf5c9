"""Token-id files in patched frame-of-reference blocks.

Ids are cut into blocks of 128.  A block stores its minimum and the
differences from it in as many bits as most of them need; the few that need
more stand in an exception list.  An index of block starts lets a reader
decode any range of blocks alone.

A stored token table has one row per segment of whole documents, in the order
of doc_id: the documents' ids and token counts and the packed token ids.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitals.llm.text import read_documents, runs, space_chunks, space_cuts, text_bytes, tokenizer_file, totals
from vitals.session import run_folder

BLOCK = 128
FITTING = 0.9
"""Share of a block's values that its width must hold."""
ROW = 256
"""Most distinct chunks that are encoded as one text."""
SLICE = 64
"""Such texts that are encoded at once."""
REMEMBERED = 16 << 20
"""Bytes of distinct chunks that a task remembers before it starts anew."""


def _bits(values: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.uint8)


def _words(values: np.ndarray, width: int) -> np.ndarray:
    """Blocks of values under 2^width as 64-bit words, ``2 * width`` a block."""
    lanes = np.ascontiguousarray(values.reshape(-1, 64).T.astype(np.uint64))
    out = np.zeros((width, lanes.shape[1]), np.uint64)
    for i in range(64):
        k, shift = divmod(i * width, 64)
        out[k] |= lanes[i] << np.uint64(shift)
        if shift + width > 64:
            out[k + 1] |= lanes[i] >> np.uint64(64 - shift)
    return out.T.reshape(-1, 2 * width)


def _values(words: np.ndarray, width: int) -> np.ndarray:
    lanes = np.ascontiguousarray(words.reshape(-1, width).T)
    out, mask = np.empty((64, lanes.shape[1]), np.uint64), np.uint64((1 << width) - 1)
    for i in range(64):
        k, shift = divmod(i * width, 64)
        out[i] = lanes[k] >> np.uint64(shift)
        if shift + width > 64:
            out[i] |= lanes[k + 1] << np.uint64(64 - shift)
        out[i] &= mask
    return out.T.reshape(-1, BLOCK)


def pack(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids.

    Layout, little-endian: counts of ids, blocks and exceptions; then for each
    block its minimum, its width, the start of its words and of its
    exceptions; then place and value of each exception; then the words.
    """
    count = -(-len(ids) // BLOCK)
    padded = np.full(count * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    padded[: len(ids)] = ids
    blocks = padded.reshape(count, BLOCK)
    least = blocks.min(axis=1) if count else np.zeros(0, np.uint32)
    above = blocks - least[:, None]
    rank = int(FITTING * (BLOCK - 1))
    width = _bits(np.partition(above, rank, axis=1)[:, rank]) if count else np.zeros(0, np.uint8)
    outlier = (above.astype(np.uint64) >> width[:, None].astype(np.uint64)) > 0
    late, place = np.nonzero(outlier)
    start = np.concatenate(([0], np.cumsum(2 * width.astype(np.uint32)))).astype(np.uint32)
    words = np.zeros(int(start[-1]), np.uint64)
    kept = np.where(outlier, 0, above)
    for w in np.unique(width[width > 0]):
        mine = np.flatnonzero(width == w)
        words[start[mine][:, None] + np.arange(2 * int(w))] = _words(kept[mine], int(w))
    listed = np.searchsorted(late, np.arange(count + 1)).astype(np.uint32)
    return b"".join((
        struct.pack("<III", len(ids), count, len(late)), least.astype("<u4").tobytes(), width.tobytes(),
        start.astype("<u4").tobytes(), listed.astype("<u4").tobytes(),
        place.astype(np.uint8).tobytes(), above[outlier].astype("<u4").tobytes(), words.astype("<u8").tobytes()))


def unpack(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` up to (not including) ``last``, all by default."""
    n, count, late = struct.unpack_from("<III", data)
    at = 12

    def take(kind: str, size: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, size, at)
        at += found.nbytes
        return found

    least, width = take("<u4", count), take("u1", count)
    start, listed = take("<u4", count + 1), take("<u4", count + 1)
    place, value = take("u1", late), take("<u4", late)
    last = count if last is None else min(last, count)
    words = np.frombuffer(data, "<u8", int(start[last] - start[first]), at + 8 * int(start[first]))
    out = np.zeros((last - first, BLOCK), np.uint32)
    for w in np.unique(width[first:last]):
        if w:
            mine = np.flatnonzero(width[first:last] == w)
            out[mine] = _values(words[(start[first:last][mine] - start[first])[:, None] + np.arange(2 * int(w))], int(w))
    own = slice(int(listed[first]), int(listed[last]))
    out[np.repeat(np.arange(last - first), np.diff(listed[first : last + 1])), place[own]] = value[own]
    return (out + least[first:last, None]).reshape(-1)[: n - first * BLOCK]


@lru_cache(maxsize=2)
def _tokenizer(definition: bytes):
    """The tokenizer, and how many bytes each of its ids stands for."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    vocabulary = tokenizer.get_vocab()
    widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    widths[list(vocabulary.values())] = [len(token) for token in vocabulary]  # a character for each byte
    return tokenizer, widths


_LETTER = np.isin(np.arange(256), [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)])
_MARK = np.isin(np.arange(256), [ord(c) for c in ",.;:!?\n"])


def chunk_cuts(data: np.ndarray) -> np.ndarray:
    """:func:`space_cuts`, and those between a plain letter and a punctuation mark
    and before the end of a line: the tokenizer's split pattern never reaches over them."""
    cut = space_cuts(data)
    at = np.flatnonzero(_MARK[data[1:]]) + 1
    last = data[at - 1]
    cut[at[_LETTER[last] | (data[at] == 0x0A) & _MARK[last] & (last != 0x0A)]] = True
    return cut


def _encode_chunks(chunks: pa.Array, definition: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of distinct chunks and the edges between them.

    They are encoded in rows of many, since each call has its cost, and told
    apart again by the bytes that their ids stand for."""
    tokenizer, widths = _tokenizer(definition)
    data, edges = text_bytes(chunks)
    joined = chunk_cuts(data)[edges[:-1]]  # no token reaches over these edges
    joined[::ROW] = False
    starts = np.append(edges[:-1][~joined], len(data))
    rows = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    found = [np.zeros(0, np.uint32)]
    for a in range(0, len(rows), SLICE):  # an encoding is far larger than its ids
        some = tokenizer.encode_batch_fast(rows.slice(a, SLICE).to_pylist(), add_special_tokens=False)
        found.append(np.fromiter(chain.from_iterable(e.ids for e in some), np.uint32))
    flat = np.concatenate(found)
    ends = np.cumsum(widths[flat])
    if len(data) and (not len(ends) or ends[-1] != len(data)):
        raise ValueError("the tokenizer does not keep every byte of a text")
    return flat, np.searchsorted(ends, edges, side="right")


class Encoder:
    """Encodes batches of texts and remembers their chunks, up to
    :data:`REMEMBERED` bytes, so that a chunk is encoded once for many batches."""

    def __init__(self, definition: bytes):
        self.definition = definition
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.edges = pa.array([], pa.large_string()), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts (null: none) and the count of each text."""
        if self.known.nbytes > REMEMBERED:
            self._forget()
        chunks, at = space_chunks(texts, chunk_cuts)
        distinct = chunks.dictionary_encode()
        place = pc.index_in(distinct.dictionary, value_set=self.known)
        new = distinct.dictionary.filter(place.is_null())
        place = place.fill_null(-1).to_numpy().astype(np.int64)
        place[place < 0] = len(self.known) + np.arange(len(new))
        ids, edges = _encode_chunks(new, self.definition)
        self.known = pa.concat_arrays([self.known, new])
        self.edges = np.concatenate((self.edges, len(self.ids) + edges[1:]))
        self.ids = np.concatenate((self.ids, ids))
        codes = place[distinct.indices.to_numpy()]
        lengths = np.diff(self.edges)[codes]
        return self.ids[runs(self.edges[codes], lengths)], totals(lengths, at)


SEGMENTS = "part int, segment int, doc_ids array<bigint>, n_tokens array<bigint>, n_ids bigint, packed binary"


def write_token_files(docs: DataFrame, path: str, definition: bytes, end_id: int = 0) -> None:
    """Encode every text (null: empty), end each document with ``end_id``, and
    write the ids to ``path`` in ascending order of doc_id.

    Null ids come first; documents that share an id stand together, ordered by
    text.  Other columns are not stored.  An empty table gives empty files.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encode = TaskContext.get().partitionId(), Encoder(definition)
        for k, batch in enumerate(b for b in batches if b.num_rows):
            ids, sizes = encode(batch["text"])
            ids = np.insert(ids, np.cumsum(sizes), np.uint32(end_id))
            yield pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([k], pa.int32()), pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
                pa.array([sizes + 1], pa.list_(pa.int64())), pa.array([len(ids)], pa.int64()), pa.array([pack(ids)], pa.binary()),
            ], names=["part", "segment", "doc_ids", "n_tokens", "n_ids", "packed"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SEGMENTS).write.parquet(path)


def segment_starts(segments: DataFrame) -> DataFrame:
    """How many ids lie before each segment: a running sum in each part, and one
    over the parts' totals (a row for each part)."""
    sizes = segments.select("part", "segment", "n_ids")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("part", "segment", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("before")).join(parts, "part").select(
        "part", "segment", (F.col("base") + F.col("before")).alias("first"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token table: doc_id, start (ids before it), n_tokens and
    ids, the token ids as little-endian unsigned 32-bit integers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, sizes = unpack(row["packed"]).astype("<u4"), np.array(row["n_tokens"])
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + ends - sizes), pa.array(sizes), pa.array([ids[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    stored = spark.read.schema(SEGMENTS).parquet(path)
    # Segments get their place while their ids are still packed.
    placed = stored.select("part", "segment", "doc_ids", "n_tokens", "packed").join(segment_starts(stored), ["part", "segment"])
    return placed.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as a token table, read it back, and return where each
    document starts, how many ids it has and their checksum."""
    path = f"{run_folder(spark, 'token-files')}/data"
    write_token_files(read_documents(spark, sf_dir, "doc_id", "text"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
