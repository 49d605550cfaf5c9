"""Layered table storage on plain Parquet.

A table is a folder ``<root>/<layer>/<name>`` with a numbered sub-folder for
each write: ``v<n>`` holds the whole table, ``u<n>`` a batch of rows on top of
what came before.  A write becomes visible only once Spark has committed it
(its ``_SUCCESS`` marker exists); readers take the newest whole copy and the
batches after it, and keep the latest row of each key.  So an upsert costs as
much as its batch, a job may overwrite a table while reading it, and a job that
fails half way changes nothing.  Formats with ``MERGE INTO`` (Delta, Iceberg)
would replace this on clusters that have them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitals.operators.latest import keep_latest, require_keys

LAYERS = ("landing", "bronze", "silver", "gold", "reports")


class Warehouse:
    """Parquet tables under one root folder, grouped by layer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths ---------------------------------------------------------
    def table_path(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{name}"

    def _writes(self, layer: str, name: str, committed: bool = True) -> list[str]:
        """Names of the table's write folders, oldest first."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.table_path(layer, name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            folder = status.getPath().getName()
            if folder[:1] in ("u", "v") and folder[1:].isdigit():
                if not committed or fs.exists(status.getPath().suffix("/_SUCCESS")):
                    found.append(folder)
        return sorted(found, key=lambda folder: int(folder[1:]))

    def current_paths(self, layer: str, name: str) -> list[str]:
        """The newest whole copy of the table and the batches written since."""
        writes = self._writes(layer, name)
        first = max((i for i, folder in enumerate(writes) if folder[0] == "v"), default=0)
        return [f"{self.table_path(layer, name)}/{folder}" for folder in writes[first:]]

    def exists(self, layer: str, name: str) -> bool:
        return bool(self.current_paths(layer, name))

    # -- reading -------------------------------------------------------
    def read(self, layer: str, name: str, among: DataFrame | None = None) -> DataFrame:
        """The table's current rows.

        ``among`` holds key columns; only rows that match one of its rows are
        read, before the latest of each key is picked.
        """
        paths = self.current_paths(layer, name)
        if not paths:
            raise FileNotFoundError(f"table {layer}.{name} has not been written")
        # A later batch can bring new columns; they are NULL in earlier rows.
        table = self.spark.read.option("mergeSchema", len(paths) > 1).parquet(*paths)
        if among is not None:
            wanted = among.distinct()
            table = table.join(wanted, reduce(lambda a, b: a & b, [table[c].eqNullSafe(wanted[c]) for c in wanted.columns]), "left_semi")
        if len(paths) == 1:
            return table
        rule = self._rule(paths[-1])
        return keep_latest(table, rule["merge_key"], rule["merge_order"])

    def _rule(self, path: str) -> dict:
        """Key and order by which a write is merged."""
        return next(f.metadata for f in self.spark.read.parquet(path).schema if "merge_key" in f.metadata)

    def merge_counts(self, layer: str, name: str, earlier: Sequence[str]) -> tuple[int, int, int]:
        """Keys of the table in its ``earlier`` writes (see :meth:`current_paths`),
        those that later upserts added, and those that they replaced.  Only key
        columns are read."""
        later = [p for p in self.current_paths(layer, name) if p not in earlier]
        if not later and not earlier:
            return 0, 0, 0
        key = self._rule((later or earlier)[-1])["merge_key"]
        seen = [self.spark.read.parquet(*paths).select(*key, F.lit(bit).alias("_seen")) for paths, bit in ((earlier, 1), (later, 2)) if paths]
        both = reduce(DataFrame.union, seen).groupBy(*key).agg(F.bit_or("_seen").alias("_seen"))
        return tuple(both.agg(F.count_if(F.col("_seen") != 2), F.count_if(F.col("_seen") == 2), F.count_if(F.col("_seen") == 3)).first())

    def row_count(self, layer: str, name: str) -> int:
        return self.read(layer, name).count() if self.exists(layer, name) else 0

    # -- writing -------------------------------------------------------
    def _write(self, layer: str, name: str, kind: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        earlier = self._writes(layer, name, committed=False)
        number = int(earlier[-1][1:]) + 1 if earlier else 1
        path = f"{self.table_path(layer, name)}/{kind}{number:010d}"
        writer = df.write.mode("error")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def replace(self, layer: str, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as the whole table and return its folder."""
        return self._write(layer, name, "v", df, partition_by)

    def upsert(
        self,
        layer: str,
        name: str,
        batch: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        check_keys: bool = False,
    ) -> str:
        """Merge ``batch`` into the table: per key, the latest row by ``order`` wins.

        Stored rows are neither read nor written.  Stored keys absent from the
        batch stay.  With ``check_keys`` a NULL key fails the write before it
        commits.  Key and order are stored with the rows, for readers.
        """
        if check_keys:
            batch = require_keys(batch, key, name)
        rows = keep_latest(batch, key, order)
        return self._write(layer, name, "u", rows.withMetadata(key[0], {"merge_key": list(key), "merge_order": list(order)}))

    def compact(self, layer: str, name: str) -> None:
        """Write one whole copy of a table that consists of several batches, so
        that reading it needs no merge.  Earlier folders are not read any more."""
        if len(self.current_paths(layer, name)) > 1:
            self.replace(layer, name, self.read(layer, name))


def public_columns(df: DataFrame) -> DataFrame:
    """Drop the technical ``_``-prefixed columns kept for merging."""
    return df.select(*[F.col(c) for c in df.columns if not c.startswith("_")])
