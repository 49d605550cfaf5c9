"""Licences, personal data and toxicity on small made-up texts."""

import math
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.conftest import prose
from vitals.llm import licenses, personal_data, toxicity
from vitals.llm.text import text_bytes, word_hashes


def test_phrases_and_places(spark):
    text = "Under the MIT-License, not the mit  license9; GNU Lesser General\nPublic License. MIT License mit license"
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (17, 4, 2, 15)
    assert (row.base_labels, row.labels) == ("gpl,mit", "gpl,lgpl,mit")


@pytest.mark.parametrize("expression, labels, score", [
    ("mit", {"mit"}, 0.2),
    ("mit or gpl-3.0-only", {"mit", "gpl-3.0-only"}, 0.2),
    ("mit and (apache-2.0 or gpl-2.0)", {"mit", "apache-2.0", "gpl-2.0"}, 0.3),
    ("gpl-2.0 with classpath-exception-2.0 and mit */", {"gpl-2.0", "mit"}, 0.5),
    ("(mit or", None, None),
    ("mit)", None, None),
    ("", None, None),
])
def test_expressions(expression, labels, score):
    found = licenses.evaluate(expression)
    assert found is None if labels is None else (found[0] == labels and found[1] == pytest.approx(score))


def test_tag_in_a_text():
    assert licenses.scan(b"# SPDX-License-Identifier: Apache-2.0 OR MIT\ncode")[5:] == ("apache-2.0,mit", 0.2)


def test_scans_take_odd_rows(odd_docs, no_docs):
    model = personal_data.train(odd_docs)
    learnt = toxicity.train(odd_docs, odd_docs.selectExpr("doc_id", "null as toxic"))
    for scan in (licenses.scan_licenses, lambda d: personal_data.find(d, model), lambda d: toxicity.score(d, learnt)):
        assert scan(odd_docs).count() == odd_docs.count()
        assert scan(no_docs).count() == 0


# The patterns as plain expressions, free of the anchors that spare retries.
PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_spans(text):
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            if (kind == 0 or kind == 1 and all(int(p) < 256 for p in m[0].split("."))
                    or kind == 2 and 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
                    or kind == 3 and 9 <= len(digits) <= 15):
                yield kind, *m.span()


def test_patterns_find_what_plain_ones_find():
    rng = random.Random(3)
    pieces = ["a", "b.c", "@", ".", "-", " ", "+", "1", "12", "4111111111111111", "4111 1111 1111 1111", "10.0.0.1", "+1 (555) 010-9999", "_", "é", "(", ")"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(14)))
        assert personal_data.base_spans(text) == list(plain_spans(text)), text


def test_repeated_number_in_another_form(spark):
    # Made-up numbers; the second and third form of each have no pattern.
    texts = [f"{prose(i, 8)} call +1 (555) 010-{1000 + i} today {prose(i, 5)} or 1555010{1000 + i} later, 1 (555) 010-{1000 + i} too" for i in range(40)]
    texts += [f"order 1555010{1000 + i} shipped" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in personal_data.find(docs, personal_data.train(docs)).collect():
        text = texts[row.doc_id]
        assert [text[s.start : s.end] for s in row.base] == ([f"+1 (555) 010-{1000 + row.doc_id}"] if row.doc_id < 40 else [])
        assert {tuple(s) for s in row.base} <= {tuple(s) for s in row.spans}
        number = 1000 + row.doc_id
        forms = [f"+1 (555) 010-{number}", f"1555010{number}", f"1 (555) 010-{number}"]
        assert [text[s.start : s.end] for s in row.spans] == (forms if row.doc_id < 40 else [])


def test_number_is_found_to_the_end_of_a_long_text(spark):
    # A made-up number, once with its plus sign and then many times without.
    texts = ["call +15550101000 now" + " or 15550101000 then" * 300] + [f"order 1555010{2000 + i} shipped" for i in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: len(r.spans) for r in personal_data.find(docs, personal_data.train(docs)).collect()}
    assert found == {i: 301 * (i == 0) for i in range(501)}


def test_toxic_sentences_are_learnt_from_document_labels(spark):
    rng = random.Random(8)
    insults = ["zorgle", "blimfex", "snorvat"]  # made-up insults
    rows, labels = [], []
    for i in range(900):
        sentences = [prose(10_000 + 20 * i + k, 9) for k in range(rng.randrange(1, 12))]
        toxic = i % 4 == 0
        if toxic:
            at = rng.randrange(len(sentences))
            sentences[at] += f" {rng.choice(insults)} you"
        rows.append((i, ". ".join(sentences) + "."))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    known = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model = toxicity.train(docs, known, ~toxicity.held_out())
    found = toxicity.score(docs, model).join(known, "doc_id").where(toxicity.held_out()).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in found) >= 0.97 * len(found)
    offending = [s for r in found if r.toxic for s in r.offending]
    assert offending and sum(any(x in s for x in insults) for s in offending) >= 0.95 * len(offending)
    assert toxicity.clean(docs, model).join(known.where("toxic = 1"), "doc_id").count() <= 5
    long = ". ".join(prose(50_000 + k, 9) for k in range(8000))
    longs = spark.createDataFrame([(1, long), (2, f"{long}. {insults[0]} you")], "doc_id bigint, text string")
    assert {r.doc_id: r.score >= 0.5 for r in toxicity.score(longs, model).collect()} == {1: False, 2: True}


def test_long_texts_are_learnt_from(spark, monkeypatch):
    # Made-up labels: the word that tells them apart stands in long texts alone.
    rows = [(i, f"{prose(i, 12_000)}. {'zorgle' if i % 2 else 'mirror'} you") for i in range(16)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    learnt, fit = [], toxicity.fit
    monkeypatch.setattr(toxicity, "fit", lambda words, at, per_text, toxic, share: learnt.append(len(toxic)) or fit(words, at, per_text, toxic, share))
    toxicity.train(docs, docs.selectExpr("doc_id", "int(doc_id % 2) as toxic"))
    monkeypatch.setattr(toxicity, "SAMPLE_BYTES", 3 * max(len(text.encode()) for _, text in rows))
    toxicity.train(docs, docs.selectExpr("doc_id", "int(doc_id % 2) as toxic"))
    assert learnt == [16, 6]


def plain_score(text, model):
    """Noisy-or over the sentences of a text, one word at a time."""
    weights = dict(zip(model.words.tolist(), model.weights.tolist()))
    left, worst = 1.0, 0.0
    for sentence in re.split(r"(?<=[.!?\n])", text or ""):
        words = [w.lower().encode() for w in re.findall(r"[A-Za-z'\x80-\U0010ffff]+", sentence)]
        if not words:
            continue
        parts = [np.frombuffer(w[:n], np.uint8) for w in words for n in (len(w), toxicity.STEM)]
        hashes = {int(word_hashes(x, np.array([0]), np.array([len(x)]))[0] >> np.uint64(32)) for x in parts}
        score = 1 / (1 + math.exp(-(model.bias + sum(weights.get(h, 0) for h in hashes))))
        left *= min(1, (1 - score) / 0.8)  # what it scores beyond a harmless sentence
        worst = max(worst, score)
    return 1 - left * (1 - min(worst, 0.2)), worst


def test_scores_are_a_noisy_or_of_sentences(spark):
    insults = ["zorgle", "blimfex", "snorvat"]  # made-up insults
    x = [np.frombuffer(w.encode(), np.uint8) for w in [*insults, "river", "stone"]]
    hashes = np.array([word_hashes(w, np.array([0]), np.array([len(w)]))[0] >> np.uint64(32) for w in x], np.uint32)
    order = np.argsort(hashes)
    model = toxicity.Model(hashes[order], np.array([3.4, 5.0, 2.5, 0.4, -0.3])[order], -3.0)
    rows = [(i, ". ".join(prose(i * 50 + k, 6) + f" {insults[k % 3]}" * ((i + k) % 5 == 0) for k in range(i))) for i in range(1, 40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for r in toxicity.score(docs, model).collect():
        score, worst = plain_score(rows[r.doc_id - 1][1], model)
        assert r.score == pytest.approx(score) and r.score >= worst - 1e-12
        assert bool(r.offending) == (worst >= 0.5)


def test_cleaning_odd_rows(odd_docs, no_docs):
    model = toxicity.Model(np.zeros(0, np.uint32), np.zeros(0), -3.0)
    clash = odd_docs.withColumnRenamed("lang", "offending")
    kept = toxicity.clean(clash, model)
    assert kept.columns == clash.columns and sorted(map(str, kept.collect())) == sorted(map(str, clash.collect()))
    assert toxicity.clean(clash, model, limit=0.01).count() == 0 == toxicity.clean(no_docs, model).count()


def test_many_notices_take_linear_time():
    def seconds(notices):
        start = time.process_time()
        assert licenses.scan(b"mit license x " * notices)[1:4] == (notices, 0, 3 * notices - 3)
        return time.process_time() - start

    assert seconds(80_000) < 5 + 20 * seconds(8_000)


def test_memory_of_scoring_does_not_follow_the_batch():
    texts = pa.array([prose(i, 400) + "." for i in range(2000)] + [None, ""])
    model = toxicity.Model(np.zeros(0, np.uint32), np.zeros(0), -1.0)
    tracemalloc.start()
    scores, offending = toxicity.scored(texts, model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * texts.nbytes
    assert len(scores) == len(offending) == len(texts) and scores[:50].equals(toxicity.scored(texts[:50], model)[0])


def test_words_hash_alike_in_any_company():
    words = [f"w{i}" * (1 + i % 5) for i in range(50_000)]
    data, at = text_bytes(pa.array(words))
    together = word_hashes(data, at[:-1], at[1:])
    assert len(set(together.tolist())) == len(set(words))
    assert all(word_hashes(data, at[i : i + 1], at[i + 1 : i + 2])[0] == together[i] for i in range(0, 50_000, 997))
