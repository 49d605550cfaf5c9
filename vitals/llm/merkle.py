"""Document fingerprints as Merkle trees.

A text is cut into sections (after blank lines), these into paragraphs (lines)
and these into pieces (sentences; very long ones are cut on).  A paragraph is
hashed by its characters, a section by its paragraphs, and the root by all
sections.  Equal roots mean equal texts; where roots differ, the branches that
differ lead to the edit, and the share of equal pieces says how alike two texts
are.

A fingerprint is the tree as one string: the root, then ``;`` and the hash of
each section, in it ``:`` and the hash of each paragraph, in it ``-`` and the
hash of each piece.  Below the root hashes are shortened.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.llm.positions import positions
from vitals.llm.text import read_documents, stored

SECTIONS = r"(?<=\n\r?\n)(?![\r\n])"
PARAGRAPHS = r"(?<=\n)"
PIECES = r"[^.!?\n]{1,200}[.!?]*|[.!?]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once."""
    return F.transform(F.array(value), use)[0]


def _node(text: Column) -> Column:
    """A paragraph: its hash, and how it reads in a fingerprint."""
    pieces = F.transform(F.regexp_extract_all(text, F.lit(PIECES), F.lit(0)), lambda p: F.hex(F.pmod(F.xxhash64(p), F.lit(1 << 40))))
    return _let(F.sha2(text, 256), lambda h: F.struct(
        h.alias("hash"), F.concat(F.substring(h, 1, 16), F.lit("-"), F.array_join(pieces, "-")).alias("shown")))


def _joined(nodes: Column) -> tuple[Column, Column]:
    """The hash over the hashes of nodes, and the nodes as they read."""
    return F.sha2(F.array_join(F.transform(nodes, lambda n: n["hash"]), ""), 256), F.transform(nodes, lambda n: n["shown"])


def fingerprint(text: Column) -> Column:
    """The Merkle tree of a text as a string; null counts as empty."""

    def section(part: Column) -> Column:
        def node(paragraphs: Column) -> Column:
            digest, shown = _joined(paragraphs)
            return _let(digest, lambda h: F.struct(h.alias("hash"), F.concat(F.substring(h, 1, 16), F.lit(":"), F.array_join(shown, ":")).alias("shown")))

        return _let(F.transform(F.filter(F.split(part, PARAGRAPHS), lambda p: p != ""), _node), node)

    def root(sections: Column) -> Column:
        digest, shown = _joined(sections)
        return F.concat_ws(";", digest, shown)

    return _let(F.transform(F.filter(F.split(F.coalesce(text, F.lit("")), SECTIONS), lambda s: s != ""), section), root)


def likeness(one: Column, two: Column) -> Column:
    """How alike two texts are by their fingerprints, from 0 to 1: the distinct
    pieces that both have, as a share of the mean number.  Equal texts give 1."""
    a, b = (F.array_distinct(F.regexp_extract_all(f, F.lit("-([0-9A-F]+)"), F.lit(1))) for f in (one, two))

    def share(both: Column) -> Column:
        total = F.size(both["a"]) + F.size(both["b"])
        return F.when(total > 0, 2 * F.size(F.array_intersect(both["a"], both["b"])) / total).otherwise(0.0)

    return F.when(one == two, 1.0).otherwise(_let(F.struct(a.alias("a"), b.alias("b")), share))


def first_edit(one: Column, two: Column) -> Column:
    """Section and paragraph (from 1) where two texts begin to differ, found by
    following the first branches that differ; null for equal texts."""

    def rest(parts: Column) -> Column:
        return F.slice(parts, 2, F.size(parts))  # a node's own hash stands first

    def differing(a: Column, b: Column) -> Column:
        return F.array_position(F.zip_with(rest(a), rest(b), lambda x, y: x.eqNullSafe(y)), False).cast("int")

    def branch(trees: Column) -> Column:
        def within(place: Column) -> Column:
            a, b = (F.split(F.coalesce(F.get(trees[c], place), F.lit("")), ":") for c in "ab")
            return F.struct(place.alias("section"), differing(a, b).alias("paragraph"))

        return _let(differing(trees["a"], trees["b"]), within)

    return F.when(one != two, _let(F.struct(F.split(one, ";").alias("a"), F.split(two, ";").alias("b")), branch))


def followers(docs: DataFrame) -> DataFrame:
    """Each distinct doc_id with ``before``, the id that it follows in descending
    order (nulls last; the first follows the last), and ``third``, a third of the
    characters of the text that it follows."""
    sizes = docs.groupBy("doc_id").agg(F.max(F.coalesce(F.char_length("text"), F.lit(0))).alias("n"))
    placed = positions(sizes, F.desc_nulls_last("doc_id"))
    last = placed.agg(F.max("place").alias("last"))  # one row
    before = placed.select(F.col("doc_id").alias("before"), F.floor(F.col("n") / 3).cast("int").alias("third"), (F.col("place") + 1).alias("place"))
    turned = before.join(F.broadcast(last)).withColumn("place", F.when(F.col("place") > F.col("last"), 0).otherwise(F.col("place")))
    return placed.select("doc_id", "place").join(turned, "place").select("doc_id", "before", "third")


def edited_copies(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of a copy whose last third is replaced by the
    beginning of the next document, and how alike they are.

    ``docs`` has doc_id and text; other columns are left out.  The next document
    is that of the next smaller doc_id, after the smallest the largest; null ids
    count as the smallest.  Of documents that share an id, the one whose
    beginning sorts first is next to others, and each of them keeps its row.
    Null texts count as empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = stored(followers(docs).withColumnRenamed("doc_id", "own"), "followers")
    linked = docs.join(order, F.col("doc_id").eqNullSafe(F.col("own"))).withColumn("fingerprint", fingerprint(F.col("text")))
    # A text travels in two pieces: its beginning to the document before it, the part that stays to its own row.
    beginning = F.struct(F.left("text", F.col("third")).alias("text"), "fingerprint")
    following = linked.groupBy("before").agg(F.min(beginning).alias("next"))
    n = F.char_length("text")
    third = F.floor(n / 3).cast("int")
    kept = linked.select("doc_id", n.alias("n_chars"), third.alias("third"), F.left("text", n - third).alias("kept"), "fingerprint")
    both = kept.join(following, F.col("doc_id").eqNullSafe(F.col("before")))
    edited = both.withColumn("edited", F.concat("kept", F.left(F.col("next.text"), F.col("third"))))
    return edited.select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
        fingerprint(F.col("edited")).alias("edited_fingerprint"), F.col("next.fingerprint").alias("next_fingerprint"),
    ).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        first_edit(F.col("fingerprint"), F.col("edited_fingerprint")).alias("first_edit"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return edited_copies(read_documents(spark, sf_dir, "doc_id", "text"))
