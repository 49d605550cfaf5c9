"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A new delivery is reduced
to one row per digest first, so a text with any number of copies is one row of
the sort-merge anti-join that finds what the index lacks; only that is
appended.  The stored side is never shuffled.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.llm.text import read_documents, stored
from vitals.session import run_folder

BUCKETS = 64


class DigestIndex:
    """Digests of all texts seen so far, in a folder that outlives the session.

    ``buckets`` is fixed when the folder is first used; choose it so that one
    bucket of the expected digests (about 50 bytes each) fits a task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{sha256(path.encode()).hexdigest()[:32]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (text_sha256 STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
        )

    def known(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, groups: DataFrame) -> None:
        """Append the digests of ``groups`` (one row each) that are new."""
        new = groups.select("text_sha256", "keep_id").join(self.known(), "text_sha256", "left_anti")
        new.repartition(self.buckets, "text_sha256").write.insertInto(self.table)


def digests(docs: DataFrame) -> DataFrame:
    """``docs`` with a row number, the length of the text in code points and
    the digest of the text without its ASCII white space (null: empty)."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({
        "_row": F.monotonically_increasing_id(),
        "_length": F.char_length(text),
        "text_sha256": F.sha2(F.translate(text, " \t\n\x0b\x0c\r", "").cast("binary"), 256),
    })


def decide(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """One row for each of ``rows`` (stored output of :func:`digests`), saying
    which row of its text stays, and add the new texts to the index.

    Of equal texts the longest original stays, then the smallest doc_id; a
    null doc_id comes last and rows alike in all of this stay once.  Where the
    index knew the text already, the row it names stays and all of ``rows``
    with that text go.  ``group_size`` counts the rows of this delivery.
    """
    best = F.max(F.struct("_length", (-F.col("doc_id")).alias("id"), (-F.col("_row")).alias("row")))
    groups = rows.groupBy("text_sha256").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")).select(
        "text_sha256", "group_size", (-F.col("best.id")).alias("keep_id"), (-F.col("best.row")).alias("_keep_row"))
    earlier = index.known().select("text_sha256", F.col("keep_id").alias("_known_id"), F.lit(True).alias("_known"))
    groups = stored(groups.join(earlier, "text_sha256", "left"), "digest-groups")
    index.add(groups)
    known = F.coalesce("_known", F.lit(False))
    return rows.join(groups, "text_sha256").select(
        rows["*"],
        F.when(known, F.col("_known_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        "group_size",
        (~known & (F.col("_row") == F.col("_keep_row"))).alias("kept"),
    )


def unique_documents(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns."""
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])  # no clash with the columns added here
    at = {c.lower(): f"c{i}" for i, c in reversed(list(enumerate(docs.columns)))}
    rows = stored(digests(plain.withColumns({"doc_id": F.col(at["doc_id"]), "text": F.col(at["text"])})).drop("text"), "digests")
    kept = decide(rows.select("doc_id", "_row", "_length", "text_sha256"), index).where("kept").select("_row")
    return rows.join(kept, "_row", "left_semi").select(*plain.columns).toDF(*docs.columns)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the document that stays for its text, by a new index."""
    rows = stored(digests(read_documents(spark, sf_dir, "doc_id", "text")).drop("text"), "digests")
    index = DigestIndex(spark, f"{run_folder(spark, 'digest-index')}/data")
    return decide(rows, index).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
