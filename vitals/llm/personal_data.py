"""Personal data in texts, by patterns and a skip-chain conditional random field.

Patterns find addresses and numbers in their usual form.  The same number often
returns in another form, where no pattern fits.  So words with digits or an
``@`` are the nodes of a random field over each document, and so is each number
that they spell: neighbours share potentials, and all words of a number are
linked to it, however far apart.  Loopy message passing carries the labels that
the patterns gave to the similar words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.llm.text import SPACES, read_documents, text_bytes, word_spans

KINDS = ("email", "ip", "card", "phone")
LABELS = (*KINDS, "other")
OTHER = len(KINDS)

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile("[^0-9]+")
_EDGES = "\"'`,;:!?.()[]{}<>|*_-"

GROUPED = (KINDS.index("card"), KINDS.index("phone"))
"""Kinds whose numbers may be written over several words."""
LOCAL_DIGITS, PHONE_DIGITS, CARD_DIGITS = 7, 9, 19
"""Fewest digits of a local and of a whole phone number, and most of a card."""
SETTLED = 0.01
"""Messages of a text that change by less are final."""
ROUNDS = 1000
"""Most rounds of message passing, for loops in which messages never settle."""
SHAPES = 21 * 4 * 2 * 2 * 2 * 2
"""How many word shapes there are (see :func:`shape`)."""


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@`` so that long words cost no retries."""
    done = 0
    at = text.find("@")
    while at >= 0:
        local = text[done:at]
        start = done + len(local.rstrip(_LOCAL))
        host = _DOMAIN.match(text, at + 1) if start < at else None
        done = at + 1
        if host:
            yield start, host.end()
            done = host.end()
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2]) % 10 == -sum(v * 2 - 9 * (v > 4) for v in values[1::2]) % 10


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end (in code points) of all that the patterns find."""
    found = [(0, a, b) for a, b in emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) < 4 and int(p) < 256 for p in (x.lstrip("0") or "0" for x in m[0].split("."))):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = _DIGITS.sub("", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_DIGITS.sub("", m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def shape(word: str) -> int:
    """Digits (up to 20), dots (up to 3), and whether there are letters, an
    ``@``, a plus sign and a hyphen or bracket, as one number."""
    digits = min(20, sum(map(word.count, "0123456789")))
    flags = (any(c.isalpha() for c in word), "@" in word, "+" in word, any(c in word for c in "-()"))
    number = digits * 4 + min(3, word.count("."))
    for flag in flags:
        number = 2 * number + flag
    return number


def key_of(form: str) -> str:
    """What all forms of an address or number have in common.  Short numbers keep
    their groups apart: 10.0.0.1 is not 10001."""
    if "@" in form:
        return form.lower().strip(_EDGES)
    digits = _DIGITS.sub("", form)
    return digits if len(digits) >= LOCAL_DIGITS else _DIGITS.sub(".", form).strip(".")


def nodes(texts: pa.Array) -> tuple[list[list[tuple[int, int, int]]], dict[str, np.ndarray]]:
    """Pattern spans of each text, and the words with a digit or an ``@``: their
    text, start, end, shape, label by the patterns, and their links to the next
    word and to the number they spell (``same``).  ``number`` has the label of
    each number, which is that of any form of it that a pattern finds in the text."""
    data, at = text_bytes(texts)
    begin, end, _ = word_spans(~SPACES[data], at)
    telling = np.concatenate(([0], np.cumsum(((data >= 0x30) & (data <= 0x39)) | (data == 0x40))))
    picked = np.flatnonzero(telling[end] > telling[begin]) if len(begin) else np.zeros(0, np.int64)
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    of = np.searchsorted(at, begin[picked], side="right") - 1
    start, stop = points[begin[picked]] - points[at[of]], points[end[picked]] - points[at[of]]
    spans: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    shapes, labels = np.zeros(len(picked), np.int64), np.full(len(picked), OTHER)
    follows = (np.diff(picked, prepend=-2) == 1) & (np.diff(of, prepend=-1) == 0)
    links: list[tuple[int, int]] = []
    numbers: list[int] = []
    edges = np.searchsorted(of, np.arange(len(texts) + 1))
    for i in np.unique(of):
        text = texts[i].as_py()
        spans[i] = base_spans(text)
        a, b = edges[i], edges[i + 1]
        known: dict[str, int] = {}
        spelt: dict[int, str] = {}
        for kind, first, last in spans[i]:  # words that a span covers or touches
            low, high = a + np.searchsorted(stop[a:b], first, side="right"), a + np.searchsorted(start[a:b], last)
            labels[low:high] = kind
            whole = key_of(text[first:last])
            known[whole] = kind
            so_far = ""
            for n in range(low, high):
                spelt[n] = whole
                if kind in GROUPED:  # the span may run on into the next number
                    digits = _DIGITS.sub("", text[max(first, start[n]) : min(last, stop[n])])
                    so_far += digits
                    known |= {x: kind for x, least in ((digits, LOCAL_DIGITS), (so_far, PHONE_DIGITS)) if len(x) >= least}
        seen: dict[str, int] = {}
        done = a
        for n in range(a, b):
            word = text[start[n] : stop[n]]
            shapes[n] = shape(word)
            if n < done:
                continue
            done, key = n + 1, spelt.get(n) or key_of(word)
            if known and n not in spelt and key not in known and "@" not in word:
                so_far, m = _DIGITS.sub("", word), n + 1
                while m < b and follows[m] and m not in spelt and len(so_far) < CARD_DIGITS:
                    so_far, m = so_far + _DIGITS.sub("", text[start[m] : stop[m]]), m + 1
                    if len(so_far) >= PHONE_DIGITS and so_far in known:
                        done, key = m, so_far
                        break
            if len(key) >= 4:
                if key not in seen:
                    seen[key] = len(numbers)
                    numbers.append(known.get(key, OTHER))
                links += [(m, len(picked) + seen[key]) for m in range(n, done)]
    near = np.flatnonzero(follows)
    return spans, {
        "text": of, "start": start, "stop": stop, "shape": shapes, "label": labels, "number": np.array(numbers, np.int64),
        "next": np.column_stack((near - 1, near)), "same": np.array(links, np.int64).reshape(-1, 2),
    }


def train(docs: DataFrame) -> dict[str, np.ndarray]:
    """Potentials of the field, each fitted on its own to what the patterns
    label in all documents: labels by word shape, pairs of labels of neighbours,
    and labels of words with those of their numbers.  A word that no pattern
    finds, though its number is found elsewhere in the text, has no label to
    learn from.  The counts that reach the driver are as many as there are
    shapes and labels."""
    size = len(LABELS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            _, n = nodes(batch["text"])
            label = np.concatenate((n["label"], n["number"]))
            word, number = n["same"].T
            sure = np.ones(len(label), bool)
            sure[word[(label[word] == OTHER) & (label[number] != OTHER)]] = False
            total.update((0, int(k)) for k in (n["shape"] * size + n["label"])[sure[: len(n["label"])]])
            for kind, name in ((1, "next"), (2, "same")):
                one, two = n[name][sure[n[name]].all(axis=1)].T
                total.update((kind, int(k)) for k in label[one] * size + label[two])
        kinds, keys = zip(*total) if total else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int32()), pa.array(keys, pa.int32()), pa.array(total.values(), pa.int64())], names=["kind", "key", "n"])

    # Shapes are held against a label the more, the more words have them; a number
    # speaks for its label in the same measure and 10^7 times as much.
    counts = [np.full(SHAPES * size, 0.01), np.full(size * size, 0.5), np.eye(size).reshape(-1) + 1e-9]
    for kind, key, n in docs.select("text").mapInArrow(count, "kind int, key int, n bigint").groupBy("kind", "key").agg(F.sum("n")).collect():
        counts[kind][key] += n
    shapes, pairs, same = (c.reshape(-1, size) for c in counts)
    pairs = pairs + pairs.T
    single = pairs.sum(1) / pairs.sum()
    return {
        "shape": np.log(shapes / shapes.sum(1, keepdims=True)),
        "next": np.clip(np.log(pairs / pairs.sum() / np.outer(single, single)), -4, 4),
        "same": np.log(same / same.sum(1, keepdims=True)),
    }


def infer(n: dict[str, np.ndarray], model: dict[str, np.ndarray]) -> np.ndarray:
    """Label of every word by max-product message passing over all links, in each
    text until its messages no longer change."""
    own = np.concatenate((model["shape"][n["shape"]], np.zeros((len(n["number"]), len(LABELS)))))
    label = np.concatenate((n["label"], n["number"]))
    fixed = np.flatnonzero(label != OTHER)
    own[fixed] = -1e9  # no number of other words outvotes a pattern
    own[fixed, label[fixed]] = 0.0
    pairs = np.concatenate((n["next"], n["same"]))
    if not len(pairs):
        return own.argmax(1)
    source, target = np.concatenate((pairs, pairs[:, ::-1])).T
    link = np.repeat([0, 1, 2, 3], [len(n["next"]), len(n["same"])] * 2)
    potential = np.stack((model["next"], model["same"], model["next"].T, model["same"].T))[link]
    back = np.roll(np.arange(len(source)), len(pairs))
    message = np.zeros((len(source), len(LABELS)))
    belief = own.copy()
    text = np.tile(n["text"][pairs[:, 0]], 2)
    on = np.arange(len(source))  # links of the texts that have not settled
    for _ in range(ROUNDS):
        fresh = ((belief[source[on]] - message[back[on]])[:, :, None] + potential[on]).max(1)
        fresh -= fresh.max(1, keepdims=True)
        moved = np.abs(fresh - message[on]).max(1) > SETTLED
        message[on] = (message[on] + fresh) / 2  # damped, for loops
        belief[target[on]] = own[target[on]]
        np.add.at(belief, target[on], message[on])
        on = on[np.isin(text[on], text[on[moved]])]
        if not len(on):
            break
    return belief[: len(n["label"])].argmax(1)


def find(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Personal data of every text, a row for each row of ``docs``.

    ``base`` and ``spans`` are arrays of kind (its place in :data:`KINDS`),
    start and end in code points, ordered so; ``spans`` adds to the patterns'
    finds the words that the field labels beyond them.  Null and empty texts
    have none.  Other columns are left out.
    """
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, n = nodes(batch["text"])
            all_ = [list(s) for s in base]
            label = infer(n, model)
            follows = set(n["next"][:, 1].tolist())
            number = np.full(len(label), -1)
            number[n["same"][:, 0]] = n["same"][:, 1]
            last = None
            for i in np.flatnonzero((label != OTHER) & (n["label"] == OTHER)).tolist():
                word = batch["text"][int(n["text"][i])].as_py()[n["start"][i] : n["stop"][i]]
                kind, a = int(label[i]), int(n["start"][i]) + len(word) - len(word.lstrip(_EDGES))
                of = all_[n["text"][i]]
                apart = number[i] != number[i - 1] and min(number[i], number[i - 1]) >= 0
                if last == (i - 1, kind) and i in follows and kind in GROUPED and not apart:  # its groups are words of their own
                    a = of.pop()[1]
                of.append((kind, a, int(n["start"][i]) + len(word.rstrip(_EDGES))))
                last = (i, kind)
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in sorted(x)] for x in each], pa.list_(span)) for each in (base, all_)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "base", "spans"])

    kind = "array<struct<kind: int, start: int, end: int>>"
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id bigint, base {kind}, spans {kind}")


def documents_with_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    docs = read_documents(spark, sf_dir, "doc_id", "text")
    found = find(docs, train(docs))
    names = F.array(*map(F.lit, KINDS))

    def listed(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = [count(kind) for kind in range(len(KINDS))]
    return found.select("doc_id", *counts, F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
