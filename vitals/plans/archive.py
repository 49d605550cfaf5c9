"""Answering download requests from responses that have landed before.

A new store, or one that lost its tables, needs the same downloads again.
Providers limit how often they can be asked, so these jobs take what each
request would bring from the landed pages and payloads.  They return the
layouts of the connectors in :mod:`vitals.sources.fetch`, stored as a new
landing; requests that nothing answers give no row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitals.functions import civil_date_text, lenient_long
from vitals.session import configure, run_folder
from vitals.sources import fetch, weather
from vitals.sources.inputs import read_input


def _landed(spark: SparkSession, answers: DataFrame) -> DataFrame:
    path = f"{run_folder(spark, 'downloads')}/data"
    answers.write.parquet(path)
    return spark.read.schema(answers.schema).parquet(path)


def _last_day(landed: DataFrame) -> dt.date:
    """The day of the latest download, which stands for today."""
    return landed.agg(F.to_date(F.max("fetched_at"))).first()[0] or dt.date.today()


def data_points(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """The pages of all downloads of each requested ``subject_id, data_type``.

    A page counts if the page tokens lead to it from the first page of its
    download; pages behind a missing one do not.  Copies of a page land once.
    Payloads are exchanged once, with their page ids.
    """
    asked = requests.select("subject_id", F.lower(F.trim("data_type")).alias("data_type")).distinct()
    links = pages.join(asked, ["subject_id", "data_type"], "left_semi").select(
        "page_id", "fetch_id", "page_no", "page_token", F.get_json_object("payload", "$.nextPageToken").alias("next")).distinct()
    order = Window.partitionBy("fetch_id").orderBy("page_no", "page_id")
    first = F.col("page_token").isNull() & (F.row_number().over(order) == 1)
    linked = links.withColumn("linked", F.coalesce(first | (F.lag("next").over(order) == F.col("page_token")), F.lit(False)))
    reached = linked.withColumn("reached", F.min("linked").over(order)).where("reached").select("page_id")
    return pages.dropDuplicates(["page_id"]).join(reached, "page_id", "left_semi").select("page_id", *fetch.PAGE_SCHEMA.names)


def daily_rollups(people: DataFrame, pages: DataFrame, today: dt.date) -> DataFrame:
    """Daily heart-rate rollups of each ``subject_id``, one page for each 14-day
    chunk of the last 90 days and today.

    Of a day that landed more than once the latest rollup is taken, as it was
    sent, so a page holds 14 points at most.
    """
    chunks = fetch.rollup_chunks(people.select("subject_id").distinct(), today).select("subject_id", "chunk_start", "chunk_end")
    days = chunks.withColumn("date", F.explode(F.sequence("chunk_start", F.date_sub("chunk_end", 1))))
    sent = F.from_json("payload", "rollupDataPoints array<string>")["rollupDataPoints"]
    points = pages.where("data_type = 'heart-rate'").select("subject_id", "fetched_at", "page_no", F.posexplode(sent).alias("pos", "point"))
    civil = F.from_json("point", "civilStartTime struct<date: struct<year: string, month: string, day: string>>")["civilStartTime"]["date"]
    date = civil_date_text(*[lenient_long(civil[part]) for part in ("year", "month", "day")]).try_cast("date")
    latest = points.withColumn("date", date).where("date is not null").groupBy("subject_id", "date").agg(
        F.max_by(F.struct("fetched_at", "point"), F.struct("fetched_at", "page_no", "pos")).alias("found"))
    filled = days.join(latest, ["subject_id", "date"]).groupBy("subject_id", "chunk_start").agg(
        F.max("found.fetched_at").alias("fetched_at"), F.array_sort(F.collect_list(F.struct("date", "found.point"))).alias("points"))
    body = F.concat(F.lit('{"rollupDataPoints": ['), F.array_join(F.transform("points", lambda p: p["point"]), ", "), F.lit("]}"))
    fetch_id = F.xxhash64(F.lit("heart-rate"), "subject_id", "chunk_start")
    return filled.select(
        F.xxhash64(fetch_id, F.lit(0)).alias("page_id"), "subject_id", F.lit("heart-rate").alias("data_type"), fetch_id.alias("fetch_id"),
        F.lit(0).alias("page_no"), F.lit(None).cast("string").alias("page_token"), "fetched_at", body.alias("payload"))


def weather_history(locations: DataFrame, payloads: DataFrame) -> DataFrame:
    """The payloads of each ``latitude, longitude`` that hold days since 2018."""
    days = F.from_json("payload", weather.PAYLOAD_SCHEMA)["daily"]["time"]
    recent = F.exists(days, lambda day: day >= fetch.WEATHER_START)
    return payloads.where(recent).join(locations, ["latitude", "longitude"], "left_semi").select(*fetch.WEATHER_SCHEMA.names)


def body_measures(people: DataFrame, payloads: DataFrame) -> DataFrame:
    """The latest successful download of each ``subject_id``; each download holds
    the 730 days before it.  One with a status other than 0 is an error and
    answers nothing."""
    status = lenient_long(F.get_json_object("payload", "$.status"))
    good = payloads.withColumn("status", status).where("status = 0")
    latest = good.groupBy("subject_id").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("m")).select("subject_id", "m.*")
    wanted = latest.join(people, "subject_id", "left_semi")
    return good.join(wanted, ["subject_id", "fetched_at", "fetch_id"], "left_semi").select(*fetch.WITHINGS_SCHEMA.names)


# -- jobs -----------------------------------------------------------------------------------------

def google_data_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """All landed data points of each requested person and Google data type, as raw pages."""
    configure(spark)
    requests = read_input(spark, input_dir, "sync_requests").where("source = 'google'")
    return _landed(spark, data_points(requests, read_input(spark, input_dir, "google_pages")))


def google_daily_rollups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily heart rate of each person with a Google account over the 90 days
    before the latest download, as raw pages."""
    configure(spark)
    people = read_input(spark, input_dir, "subjects").where("google_account is not null")
    pages = read_input(spark, input_dir, "google_pages")
    return _landed(spark, daily_rollups(people, pages, _last_day(pages)))


def home_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily weather since 2018 at each person's home, as raw payloads."""
    configure(spark)
    homes = read_input(spark, input_dir, "subjects").select(F.col("home_latitude").alias("latitude"), F.col("home_longitude").alias("longitude"))
    return _landed(spark, weather_history(homes.distinct(), read_input(spark, input_dir, "weather_payloads")))


def withings_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Body measures of each person with a scale, as raw payloads."""
    configure(spark)
    people = read_input(spark, input_dir, "subjects").where("withings_userid is not null")
    return _landed(spark, body_measures(people, read_input(spark, input_dir, "withings_payloads")))
