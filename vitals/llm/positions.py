"""Places of rows in a global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitals.llm.text import stored


def positions(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``place``, their number from 0 in the given order.

    Rows are dealt into ranges of the order, which are numbered side by side;
    only the sizes of the ranges (one row each) meet in one task.  Rows that
    are equal in the order stand next to each other in any sequence.
    """
    ranges = stored(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.withColumn("_inside", inside).join(starts, "_range").select(*rows.columns, (F.col("_start") + F.col("_inside") - 1).alias("place"))
