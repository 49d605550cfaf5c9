"""Vectorised text handling shared by the operators.

A batch of texts is one run of UTF-8 bytes with offsets, as Arrow stores it;
words, hashes and token runs are computed on that run with numpy, so no
Python code runs per word.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from vitals.session import bound_batches, run_folder

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def read_documents(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table (all columns unless some are named)."""
    bound_batches(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select(*columns) if columns else docs


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back: later steps do not
    repeat its work, and a lost executor costs nothing that was written.  Each
    partition is one file, whatever the session says about rows in a file."""
    path = f"{run_folder(df.sparkSession, name)}/data"
    df.write.option("compression", "zstd").option("maxRecordsPerFile", 0).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of the tokenizer folder (environment variable
    TOKENIZER_DIR unless given).  It is read where the job is planned and
    travels with the tasks; its size is that of a fixed vocabulary."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a batch of texts and the n + 1 offsets that divide them."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def portions(texts: pa.Array, size: int) -> list[tuple[int, int]]:
    """Ranges of neighbouring texts that take about ``size`` bytes each.  Arrays over
    the bytes and words of a text take many times its own memory."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)) // size
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1), len(texts)]
    return list(zip(cuts, cuts[1:]))


def word_spans(is_word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every run of word bytes, and how many words lie before
    each text; runs end where a text ends."""
    edge = np.zeros(len(is_word) + 1, bool)
    edge[at] = True
    before = np.concatenate(([False], is_word[:-1])) if len(is_word) else is_word
    after = np.concatenate((is_word[1:], [False])) if len(is_word) else is_word
    begin = np.flatnonzero(is_word & (~before | edge[:-1]))
    end = np.flatnonzero(is_word & (~after | edge[1:])) + 1
    return begin, end, np.searchsorted(begin, at)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit of the result depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every run, one run after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


HASHED_BYTES = 1 << 18
"""Word bytes that are hashed at once: each takes some forty bytes of memory meanwhile."""


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    hashes = np.zeros(len(begin), np.uint64)
    if not len(begin):
        return hashes
    lengths = end - begin
    before = np.cumsum(lengths) - lengths
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _BASE))
    edges = np.flatnonzero(np.diff(before // HASHED_BYTES, prepend=-1, append=-1))
    for a, b in zip(edges, edges[1:]):
        inside = runs(np.zeros(b - a, np.int64), lengths[a:b])
        terms = _BYTE_CODES[data[inside + np.repeat(begin[a:b], lengths[a:b])]] * powers[inside]
        hashes[a:b] = mix(np.add.reduceat(terms, before[a:b] - before[a]))
    return hashes


def totals(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of the values between neighbouring offsets (0 where none lie)."""
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[at[1:]] - sums[at[:-1]]


# The last bytes of white space beyond ASCII, and first bytes that such white
# space can have; a letter may have them too, which only leaves a cut out.
_LATE_BYTES = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])
_FIRST_BYTES = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_BLANK = np.arange(256) <= 0x20
_BLANK[0x7F] = True


def space_cuts(data: np.ndarray) -> np.ndarray:
    """For each byte, and the end, whether a single space between two visible
    characters stands there.  No match of a byte-level BPE split pattern spans
    such a place."""
    cut = np.zeros(len(data) + 1, bool)
    at = np.flatnonzero(data[1:-1] == 0x20) + 1
    last, late, next_ = data[at - 1], np.where(at > 1, data[at - 2], 0), data[at + 1]
    cut[at[~(_BLANK[last] | _LATE_BYTES[late] | _BLANK[next_] | _FIRST_BYTES[next_])]] = True
    return cut


def space_chunks(texts: pa.Array, cuts: Callable[[np.ndarray], np.ndarray] = space_cuts) -> tuple[pa.Array, np.ndarray]:
    """Cut texts at all ``cuts``, so that they can be tokenized chunk by chunk.  Returns the chunks of all texts and how many lie before each text."""
    data, at = text_bytes(texts)
    cut = cuts(data)
    cut[at] = True
    cuts = np.flatnonzero(cut)
    chunks = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data))
    return chunks, np.searchsorted(cuts, at)
