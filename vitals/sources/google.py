"""Decoders for landed Google Health API pages.

A landed page is one row of ``google_pages``: ``payload`` holds the JSON
response, ``{"dataPoints": [...], "nextPageToken": ...}``, or
``{"rollupDataPoints": [...]}`` for daily heart-rate rollups.  Each data type
is described by a :class:`PointSpec`; one generic decoder turns the pages of
a type into one row per point with ``from_json`` and ``posexplode``, all in
built-in expressions.

Every numeric leaf is declared as text and converted leniently, because the
API sends numbers both quoted and bare.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from vitals.functions import (
    civil_date_text,
    duration_seconds,
    float_text,
    lenient_double,
    lenient_long,
    point_id,
)

# Ordering of copies of one point: the latest download wins, then the later
# page of that download, then the later position in the page.
MERGE_ORDER = ("_fetched_at", "_page_no", "_pos")


def _technical() -> list[Column]:
    return [
        F.col("fetched_at").alias("_fetched_at"),
        F.col("page_no").alias("_page_no"),
        F.col("pos").alias("_pos"),
    ]


@dataclass(frozen=True)
class Field:
    """One output column read from the point's value object.

    ``path`` is the dotted path inside the value object; ``kind`` is one of
    ``text``, ``double``, ``long``, ``duration`` (``"1954s"`` to seconds) or
    ``per_thousand`` (a double divided by 1000).
    """

    name: str
    path: str
    kind: str


@dataclass(frozen=True)
class PointSpec:
    """How to decode one Google data type into its bronze table."""

    data_type: str
    table: str
    value_key: str
    shape: str  # interval | instant | daily | rollup
    fields: tuple[Field, ...] = ()
    # Last part of the content key after the value key and the times:
    # ``raw:<path>`` the text as sent, ``float:<path>`` the parsed number as
    # shortest float text, ``none`` the text None, or absent (sleep, exercise).
    key_tail: str | None = None
    extra_paths: tuple[str, ...] = field(default_factory=tuple)

    @property
    def key(self) -> tuple[str, ...]:
        if self.shape in ("daily", "rollup"):
            return ("subject_id", "date")
        return ("subject_id", "data_point_id")

    @property
    def columns(self) -> list[str]:
        if self.shape == "interval":
            head = ["subject_id", "data_point_id", "platform", "start_time", "start_utc_offset_s", "end_time"]
        elif self.shape == "instant":
            head = ["subject_id", "data_point_id", "platform", "sample_time", "sample_utc_offset_s"]
        else:
            head = ["subject_id", "date"]
        return head + [f.name for f in self.fields]


# The thirteen data types: API name, bronze table, value object key, shape,
# and the fields read from the value object.
SPECS: tuple[PointSpec, ...] = (
    PointSpec("steps", "google_health_steps", "steps", "interval",
              (Field("count", "count", "long"),), key_tail="raw:count"),
    PointSpec("distance", "google_health_distance", "distance", "interval",
              (Field("value", "millimeters", "double"),), key_tail="none"),
    PointSpec("active-zone-minutes", "google_health_active_zone_minutes", "activeZoneMinutes", "interval",
              (Field("value", "activeZoneMinutes", "double"), Field("category", "heartRateZone", "text")),
              key_tail="raw:heartRateZone"),
    PointSpec("sedentary-period", "google_health_sedentary_periods", "sedentaryPeriod", "interval",
              (), key_tail="none"),
    PointSpec("activity-level", "google_health_activity_level", "activityLevel", "interval",
              (Field("category", "activityLevelType", "text"),), key_tail="raw:activityLevelType"),
    PointSpec("sleep", "google_health_sleep", "sleep", "interval",
              (Field("sleep_type", "type", "text"),
               Field("minutes_asleep", "summary.minutesAsleep", "long"),
               Field("minutes_awake", "summary.minutesAwake", "long"))),
    PointSpec("exercise", "google_health_exercise", "exercise", "interval",
              (Field("exercise_type", "exerciseType", "text"),
               Field("display_name", "displayName", "text"),
               Field("active_duration_s", "activeDuration", "duration"),
               Field("calories_kcal", "metricsSummary.caloriesKcal", "double"),
               Field("distance_m", "metricsSummary.distanceMillimeters", "per_thousand"),
               Field("steps", "metricsSummary.steps", "long"),
               Field("avg_heart_rate", "metricsSummary.averageHeartRateBeatsPerMinute", "double"),
               Field("active_zone_minutes", "metricsSummary.activeZoneMinutes", "long"))),
    PointSpec("weight", "google_health_weight", "weight", "instant",
              (Field("weight_kg", "weightGrams", "per_thousand"),), key_tail="float:weightGrams"),
    PointSpec("body-fat", "google_health_body_fat", "bodyFat", "instant",
              (Field("value", "percentage", "double"),), key_tail="float:percentage"),
    PointSpec("heart-rate", "google_health_heart_rate_daily", "heartRate", "rollup",
              (Field("avg_bpm", "beatsPerMinuteAvg", "double"),
               Field("min_bpm", "beatsPerMinuteMin", "long"),
               Field("max_bpm", "beatsPerMinuteMax", "long"))),
    PointSpec("daily-resting-heart-rate", "google_health_resting_heart_rate_daily", "dailyRestingHeartRate", "daily",
              (Field("resting_bpm", "beatsPerMinute", "double"),)),
    PointSpec("daily-oxygen-saturation", "google_health_oxygen_saturation_daily", "dailyOxygenSaturation", "daily",
              (Field("avg_pct", "averagePercentage", "double"),
               Field("lower_pct", "lowerBoundPercentage", "double"),
               Field("upper_pct", "upperBoundPercentage", "double"),
               Field("stddev_pct", "standardDeviationPercentage", "double"))),
    PointSpec("daily-heart-rate-variability", "google_health_hrv_daily", "dailyHeartRateVariability", "daily",
              (Field("avg_hrv_ms", "averageHeartRateVariabilityMilliseconds", "double"),
               Field("non_rem_bpm", "nonRemHeartRateBeatsPerMinute", "double"),
               Field("entropy", "entropy", "double"),
               Field("deep_sleep_rmssd_ms", "deepSleepRootMeanSquareOfSuccessiveDifferencesMilliseconds", "double"))),
)

SPEC_BY_TYPE = {s.data_type: s for s in SPECS}
SPEC_BY_TABLE = {s.table: s for s in SPECS}


# -- schema -----------------------------------------------------------------

def _insert(tree: dict, path: str) -> None:
    node = tree
    parts = path.split(".")
    for p in parts[:-1]:
        node = node.setdefault(p, {})
    node.setdefault(parts[-1], None)


def _to_struct(tree: dict) -> StructType:
    return StructType(
        [StructField(k, StringType() if v is None else _to_struct(v)) for k, v in tree.items()]
    )


def payload_schema(spec: PointSpec) -> StructType:
    """The narrow JSON schema of one data type's pages; every leaf is text."""
    value: dict = {}
    if spec.shape == "interval":
        for p in ("interval.startTime", "interval.startUtcOffset", "interval.endTime"):
            _insert(value, p)
    elif spec.shape == "instant":
        for p in ("sampleTime.physicalTime", "sampleTime.utcOffset"):
            _insert(value, p)
    elif spec.shape == "daily":
        for p in ("date.year", "date.month", "date.day"):
            _insert(value, p)
    for f in spec.fields:
        _insert(value, f.path)
    if spec.key_tail and ":" in spec.key_tail:
        _insert(value, spec.key_tail.split(":", 1)[1])
    value_type = _to_struct(value)
    if spec.shape == "rollup":
        date = _to_struct({"date": {"year": None, "month": None, "day": None}})
        point = StructType([StructField("civilStartTime", date), StructField(spec.value_key, value_type)])
        return StructType(
            [StructField("rollupDataPoints", ArrayType(point)), StructField("nextPageToken", StringType())]
        )
    point = StructType(
        [
            StructField("name", StringType()),
            StructField("dataSource", StructType([StructField("platform", StringType())])),
            StructField(spec.value_key, value_type),
        ]
    )
    return StructType(
        [StructField("dataPoints", ArrayType(point)), StructField("nextPageToken", StringType())]
    )


# -- decoding ---------------------------------------------------------------

def _get(base: Column, path: str) -> Column:
    c = base
    for p in path.split("."):
        c = c.getField(p)
    return c


def _convert(c: Column, kind: str) -> Column:
    if kind == "text":
        return c
    if kind == "double":
        return lenient_double(c)
    if kind == "long":
        return lenient_long(c)
    if kind == "duration":
        return duration_seconds(c)
    if kind == "per_thousand":
        return lenient_double(c) / F.lit(1000.0)
    raise ValueError(f"unknown field kind {kind!r}")


def exploded_points(pages: DataFrame, spec: PointSpec) -> DataFrame:
    """One row per point of the pages of ``spec``'s data type.

    Columns: ``subject_id, fetched_at, page_no, pos, p`` where ``p`` is the
    point struct and ``pos`` its position in the page.
    """
    array_field = "rollupDataPoints" if spec.shape == "rollup" else "dataPoints"
    parsed = F.from_json(F.col("payload"), payload_schema(spec)).getField(array_field)
    return pages.where(F.col("data_type") == spec.data_type).select(
        "subject_id", "fetched_at", "page_no", F.posexplode(parsed).alias("pos", "p")
    )


def point_rows(points: DataFrame, spec: PointSpec, technical: bool = True) -> DataFrame:
    """Project exploded points to the bronze columns of ``spec``."""
    p = F.col("p")
    v = p.getField(spec.value_key)
    cols: list[Column] = [F.col("subject_id")]
    if spec.shape == "interval":
        start = _get(v, "interval.startTime")
        end = _get(v, "interval.endTime")
        parts: list[Column] = [F.lit(spec.value_key), start, end]
        cols += [
            None,  # data_point_id, filled below
            _get(p, "dataSource.platform").alias("platform"),
            start.alias("start_time"),
            duration_seconds(_get(v, "interval.startUtcOffset")).alias("start_utc_offset_s"),
            end.alias("end_time"),
        ]
    elif spec.shape == "instant":
        t = _get(v, "sampleTime.physicalTime")
        parts = [F.lit(spec.value_key), t]
        cols += [
            None,
            _get(p, "dataSource.platform").alias("platform"),
            t.alias("sample_time"),
            duration_seconds(_get(v, "sampleTime.utcOffset")).alias("sample_utc_offset_s"),
        ]
    elif spec.shape == "daily":
        d = v.getField("date")
        cols.append(
            civil_date_text(
                lenient_long(d.getField("year")), lenient_long(d.getField("month")), lenient_long(d.getField("day"))
            ).alias("date")
        )
        parts = []
    else:  # rollup
        d = _get(p, "civilStartTime.date")
        cols.append(
            civil_date_text(
                lenient_long(d.getField("year")), lenient_long(d.getField("month")), lenient_long(d.getField("day"))
            ).alias("date")
        )
        parts = []
    if spec.shape in ("interval", "instant"):
        if spec.key_tail == "none":
            parts.append(F.lit(None).cast("string"))
        elif spec.key_tail and spec.key_tail.startswith("raw:"):
            parts.append(_get(v, spec.key_tail[4:]))
        elif spec.key_tail and spec.key_tail.startswith("float:"):
            parts.append(float_text(lenient_double(_get(v, spec.key_tail[6:]))))
        cols[1] = point_id(p.getField("name"), *parts).alias("data_point_id")
    for f in spec.fields:
        cols.append(_convert(_get(v, f.path), f.kind).alias(f.name))
    if technical:
        cols += _technical()
    return points.select(*cols)


def decode(pages: DataFrame, spec: PointSpec, technical: bool = True) -> DataFrame:
    """Decode the landed pages of one data type into bronze rows (not yet deduplicated)."""
    return point_rows(exploded_points(pages, spec), spec, technical)
