"""License scan of texts.

An Aho-Corasick automaton finds notice phrases and identifier tags in one pass
over the words of a text.  A shunting-yard parser evaluates the and/or/with
expression that follows a tag.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vitals.llm.text import read_documents

# Phrases whose places are counted, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Further notices.
NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "public domain": "public-domain",
    "cc0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "all rights reserved": "reserved",
}

# How binding a licence is, by the start of its identifier: 0 free, 1 no use.
BINDING = {
    "public-domain": 0.1, "cc0": 0.1, "unlicense": 0.1, "mit": 0.2, "bsd": 0.2, "isc": 0.2, "apache": 0.3, "cc-by": 0.3,
    "mpl": 0.5, "epl": 0.5, "lgpl": 0.5, "gpl": 0.7, "cc-by-sa": 0.7, "agpl": 0.8, "cc-by-nd": 0.9, "cc-by-nc": 0.9, "reserved": 1.0,
}
UNKNOWN = 0.9
EXCEPTION = 0.2
"""What a with-exception takes off."""

TAG = "spdx license identifier"
_TAGGED = re.compile(r"spdx[^a-z0-9]+license[^a-z0-9]+identifier[^\S\n]*:?([^\n\r]*)")
_SYMBOLS = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")
_STRENGTH = {"or": 1, "and": 2, "with": 3}

_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256)
)


def binding(identifier: str) -> float:
    known = [k for k in BINDING if identifier == k or identifier.startswith(k + "-")]
    return BINDING[max(known, key=len)] if known else UNKNOWN


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Identifiers of a lower-case licence expression and how binding it is.

    ``or`` leaves the choice of the freer side, ``and`` binds by the stricter
    one, ``with`` adds an exception.  None if it cannot be read.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, (right, b), (left, a) = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append((left, max(0.0, a - EXCEPTION)))
        else:
            values.append((left | right, min(a, b) if operator == "or" else max(a, b)))

    operand_next = True
    try:
        for symbol in _SYMBOLS.findall(expression):
            if symbol == "(" or symbol not in _STRENGTH and symbol != ")":
                if not operand_next:
                    break  # words after the expression
                if symbol == "(":
                    waiting.append(symbol)
                else:
                    values.append(({symbol}, binding(symbol)))
                    operand_next = False
            elif operand_next:
                return None
            elif symbol == ")":
                while waiting[-1] != "(":
                    apply()
                waiting.pop()
            else:
                while waiting and waiting[-1] != "(" and _STRENGTH[waiting[-1]] >= _STRENGTH[symbol]:
                    apply()
                waiting.append(symbol)
                operand_next = True
        while waiting:
            apply()
    except (IndexError, KeyError):
        return None
    return values[0] if len(values) == 1 and not operand_next else None


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in {*PHRASES, *NOTICES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: bytes) -> tuple:
    """Counts, places, labels and score of one text (see :func:`scan_licenses`)."""
    words = text.translate(_WORDS).split()
    line = f" {b' '.join(words).decode(errors='replace')} "
    hits = [(end - len(phrase) - 1, phrase) for end, phrase in _automaton().iter(line)]
    places = [at for at, phrase in hits if phrase in PHRASES]
    first = line.count(" ", 0, min(places)) if places else None
    last = first + line.count(" ", min(places), max(places)) if places else None
    base = {PHRASES[phrase] for _, phrase in hits if phrase in PHRASES}
    notices = {at: phrase for at, phrase in hits if phrase in NOTICES}  # of those that begin at a word the longest, found last
    own = {NOTICES[phrase] for phrase in notices.values()}
    scores = [binding(label) for label in base | own]
    if any(phrase == TAG for _, phrase in hits):
        for expression in _TAGGED.findall(text.decode(errors="replace").lower()):
            if parsed := evaluate(expression):
                own |= parsed[0]
                scores.append(parsed[1])
    return (
        len(words), len(places), first, last,
        ",".join(sorted(base)), ",".join(sorted(base | own)), max(scores, default=0.0),
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of every text, a row for each row of ``docs``.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z in lower case.  ``n_base`` counts the places of the three phrases of
    :data:`PHRASES`, ``first_word`` and ``last_word`` are the first and last of
    them in words from 0.  ``labels`` adds what other notices and tagged
    expressions name.  ``score`` says how binding the strictest finding is, 0
    without any.  Null and empty texts have no words and no labels; an
    unreadable expression adds nothing.  Other columns are left out.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        for batch in batches:
            found = list(zip(*(scan(t or b"") for t in batch["text"].cast(pa.binary()).to_pylist()))) or [()] * 7
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, found, kinds)], names=NAMES)

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double")


NAMES = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence scan of all documents."""
    return scan_licenses(read_documents(spark, sf_dir, "doc_id", "text"))
