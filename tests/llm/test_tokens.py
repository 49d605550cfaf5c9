"""Token files and byte-level BPE against the tokenizer libraries on whole texts."""

import uuid

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from vitals.llm import byte_bpe, token_files
from vitals.llm.text import space_chunks, tokenizer_file
from vitals.session import storage_root


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encoding(ranks):
    return tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.token_bytes(ranks), special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab'sé1. \n\t  　\u0085 世🙂Â"), max_size=25), max_size=4))
def test_chunks_encode_like_whole_texts(texts):
    whole = _whole()
    chunks, at = space_chunks(pa.array(texts, pa.string()))
    chunks = chunks.to_pylist()
    for text, a, b in zip(texts, at, at[1:]):
        assert "".join(chunks[a:b]) == text
        assert [i for c in chunks[a:b] for i in whole.encode_ordinary(c)] == whole.encode_ordinary(text)


def _whole():
    return byte_bpe._encoding(tokenizer_file("byte_bpe_50k.tiktoken"))


def test_encoding_and_decoding(odd_docs, ranks, encoding):
    rows = byte_bpe.decode(byte_bpe.encode(odd_docs, ranks), ranks).collect()
    want = sorted((str(r.doc_id), encoding.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in odd_docs.collect())
    assert sorted((str(r.doc_id), list(r.ids), bytes(r.decoded)) for r in rows) == want


def test_no_documents(no_docs, ranks, spark):
    assert byte_bpe.decode(byte_bpe.encode(no_docs, ranks), ranks).count() == 0
    path = f"{storage_root(spark)}/{uuid.uuid4().hex}"
    token_files.write_token_files(no_docs, path, tokenizer_file("byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, path).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 50_000), max_size=700), st.integers(0, 5), st.integers(0, 5))
def test_packed_blocks_round_trip(ids, first, more):
    ids = np.array(ids, np.uint32)
    packed = token_files.pack(ids)
    assert (token_files.unpack(packed) == ids).all()
    blocks = -(-len(ids) // token_files.BLOCK)
    if first < blocks:
        part = token_files.unpack(packed, first, first + 1 + more)
        assert (part == ids[first * token_files.BLOCK : (first + 1 + more) * token_files.BLOCK]).all()


def test_token_files(odd_docs, spark):
    definition = tokenizer_file("byte_bpe_50k.json")
    path = f"{storage_root(spark)}/{uuid.uuid4().hex}"
    token_files.write_token_files(odd_docs, path, definition)
    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.encode_special_tokens = True
    docs = sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or ""))
    start = 0
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert len(found) == len(docs)
    for row, doc in zip(found, docs):
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc.doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.text(st.sampled_from("abS'é1.,!? \n\t\r　世🙂"), max_size=20), max_size=4), max_size=3))
def test_remembered_chunks_encode_like_whole_texts(batches):
    definition = tokenizer_file("byte_bpe_50k.json")
    encode, whole = token_files.Encoder(definition), token_files._tokenizer(definition)[0]
    for texts in batches:
        ids, sizes = encode(pa.array(texts, pa.string()))
        ends = np.cumsum(sizes)
        assert [ids[b - n : b].tolist() for b, n in zip(ends, sizes)] == [whole.encode(t, add_special_tokens=False).ids for t in texts]
