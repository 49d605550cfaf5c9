"""Pick one row per key.

Bronze tables keep one row per key: the copy from the latest delivery wins.
Ordering columns travel with every stored row (as ``_``-prefixed technical
columns), so merging stored rows with a new batch gives the same result in
any order of delivery, and replaying an old delivery changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` (descending, NULLs last).

    One shuffle on the key; the key always includes a near-unique part (point
    id or date), so one heavy subject spreads over many tasks.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*key).orderBy(*[c.desc_nulls_last() for c in cols])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def require_keys(df: DataFrame, key: Sequence[str], table: str) -> DataFrame:
    """Fail the query that writes ``df`` if any key column is NULL.

    The check is folded into the key columns themselves, so it costs no
    extra pass and cannot be pruned away; a failing write never commits.
    """
    out = df
    for k in key:
        out = out.withColumn(
            k,
            F.coalesce(
                F.col(k),
                F.raise_error(F.lit(f"NULL key column {k} in a batch for table {table}")),
            ),
        )
    return out
