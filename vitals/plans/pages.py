"""Checks over landed Google pages: page-token chains and value revisions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.operators.store import Warehouse
from vitals.plans import bronze
from vitals.sources import google
from vitals.sources.inputs import read_input


def chain_status(pages: DataFrame, wh: Warehouse) -> DataFrame:
    """Follow each download's page-token chain from its first page.

    The chain is a linked list per ``fetch_id``: a page's successor is the
    page of the same download whose ``page_token`` equals its
    ``nextPageToken``.  Instead of walking it page by page (one join per
    page), pointer jumping doubles the hop length each round, so a chain of
    L pages needs about log2(L) self-joins; each round's state is written to
    the warehouse to cut lineage.

    Returns ``fetch_id, subject_id, data_type, pages_reached, pages_landed, complete``.
    """
    spark = wh.spark
    # the payload is left behind before rows are exchanged
    distinct = pages.select(
        "page_id", "fetch_id", "subject_id", "data_type", "page_no", "page_token",
        F.get_json_object("payload", "$.nextPageToken").alias("next_token"),
    ).dropDuplicates(["page_id"])
    path = wh.replace("landing", "page_chain_pages", distinct)
    p = spark.read.parquet(path)

    # successor of each page (lowest page_no if a token were landed twice)
    succ = (
        p.alias("a")
        .join(p.alias("b"), (F.col("a.fetch_id") == F.col("b.fetch_id")) & (F.col("a.next_token") == F.col("b.page_token")))
        .groupBy(F.col("a.page_id").alias("page_id"))
        .agg(F.min_by(F.col("b.page_id"), F.col("b.page_no")).alias("ptr"))
    )
    # state: ptr = page reached after 2^k hops (NULL once past the end),
    # hops = hops taken so far, last = last page reached
    state = p.select("page_id").join(succ, "page_id", "left").select(
        "page_id", "ptr", F.when(F.col("ptr").isNotNull(), 1).otherwise(0).cast("long").alias("hops"),
        F.coalesce(F.col("ptr"), F.col("page_id")).alias("last"),
    )
    longest = p.groupBy("fetch_id").count().agg(F.max("count")).first()[0] or 1
    rounds = max(1, math.ceil(math.log2(longest)) + 1)
    for i in range(rounds):
        s = wh.spark.read.parquet(wh.replace("landing", "page_chain_state", state))
        nxt = s.alias("n").select(F.col("page_id").alias("n_id"), F.col("ptr").alias("n_ptr"),
                                  F.col("hops").alias("n_hops"), F.col("last").alias("n_last"))
        state = s.join(nxt, s.ptr == nxt.n_id, "left").select(
            "page_id",
            F.when(F.col("ptr").isNotNull(), F.col("n_ptr")).alias("ptr"),
            (F.col("hops") + F.when(F.col("ptr").isNotNull(), F.col("n_hops")).otherwise(0)).alias("hops"),
            F.when(F.col("ptr").isNotNull(), F.col("n_last")).otherwise(F.col("last")).alias("last"),
        )
    final = wh.spark.read.parquet(wh.replace("landing", "page_chain_state", state))

    ends = p.select(F.col("page_id").alias("last"), F.col("next_token").alias("last_next"))
    firsts = (
        p.where(F.col("page_token").isNull())
        .groupBy("fetch_id")
        .agg(F.min_by("page_id", "page_no").alias("page_id"))
        .join(final, "page_id")
        .join(ends, "last", "left")
        .select(
            "fetch_id",
            # a pointer still set after all rounds means the tokens loop
            F.col("ptr").isNull().alias("_ended"),
            (F.col("hops") + 1).alias("pages_reached"),
            (F.col("ptr").isNull() & F.col("last_next").isNull()).alias("complete"),
        )
    )
    per_fetch = p.groupBy("fetch_id").agg(
        F.first("subject_id").alias("subject_id"),
        F.first("data_type").alias("data_type"),
        F.count_distinct("page_no").alias("pages_landed"),
    )
    return per_fetch.join(firsts, "fetch_id", "left").select(
        "fetch_id", "subject_id", "data_type",
        F.coalesce(F.col("pages_reached"), F.lit(0)).cast("long").alias("pages_reached"),
        F.col("pages_landed").cast("long").alias("pages_landed"),
        F.coalesce(F.col("complete"), F.lit(False)).alias("complete"),
    )


def page_chain_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per download: pages reached along the token chain, pages landed, and
    whether the chain reached its last page."""
    wh = bronze.new_warehouse(spark)
    return chain_status(read_input(spark, input_dir, "google_pages"), wh)


# data type -> (key column, value column) of the revisable values
REVISED_VALUES = {
    "steps": ("data_point_id", "count"),
    "distance": ("data_point_id", "value"),
    "weight": ("data_point_id", "weight_kg"),
    "daily-resting-heart-rate": ("date", "resting_bpm"),
}


def revisions(pages: DataFrame) -> DataFrame:
    """Points whose copies carry two or more distinct values (NULL is a value),
    with the first value landed and the value the bronze table keeps."""
    frames = []
    for data_type, (key, value) in REVISED_VALUES.items():
        rows = google.decode(pages, google.SPEC_BY_TYPE[data_type])
        frames.append(rows.select(
            "subject_id", F.lit(data_type).alias("data_type"), F.col(key).alias("data_point_id"),
            F.col(value).cast("double").alias("value"), "_fetched_at", "_page_no", "_pos",
        ))
    allrows = frames[0]
    for f in frames[1:]:
        allrows = allrows.unionByName(f)
    order = F.struct("_fetched_at", "_page_no", "_pos")
    return (
        allrows.groupBy("subject_id", "data_type", "data_point_id")
        .agg(
            F.min_by("value", order).alias("initial_value"),
            F.max_by("value", order).alias("final_value"),
            (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("versions"),
        )
        .where(F.col("versions") >= 2)
        .withColumn("versions", F.col("versions").cast("long"))
    )


def google_point_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Google points revised by a later download, with first and final values."""
    return revisions(read_input(spark, input_dir, "google_pages"))
