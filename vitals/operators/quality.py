"""Data-quality checks that return their violations as DataFrames.

* :func:`duplicate_keys` — key values (no part NULL) occurring more than once.
* :func:`null_counts` — NULL rows per checked column, zero included, in one
  pass over the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: Sequence[str], table: str) -> DataFrame:
    """``table_name, key_value, occurrences`` for each repeated key value."""
    nonnull = df.na.drop(subset=list(key))
    return (
        nonnull.groupBy(*key)
        .count()
        .where(F.col("count") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("key_value"),
            F.col("count").alias("occurrences"),
        )
    )


def null_counts(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """``table_name, column_name, nulls`` for each column, from one aggregation."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(columns)])
    )
    return agg.select(stacked.alias("s")).select(
        F.lit(table).alias("table_name"), F.col("s.column_name"), F.col("s.nulls").cast("long").alias("nulls")
    )
