"""Decoder for daily-weather downloads.

A download holds parallel arrays under ``daily``: ``time`` and one array per
variable, dates local to the location.  The ``time`` array sets the row
count: a shorter variable array pads with NULL and extra values are dropped
(``arrays_zip`` would pad to the longest array instead, so it is not used).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from vitals.functions import lenient_double

# Output column -> daily variable of the payload.
VARIABLES = {
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "precipitation": "precipitation_sum",
    "pressure_msl": "pressure_msl_mean",
}
COLUMNS = ["latitude", "longitude", "date", *VARIABLES]
KEY = ("latitude", "longitude", "date")
MERGE_ORDER = ("_fetched_at", "_pos")

PAYLOAD_SCHEMA = StructType(
    [
        StructField(
            "daily",
            StructType(
                [StructField("time", ArrayType(StringType()))]
                + [StructField(v, ArrayType(StringType())) for v in VARIABLES.values()]
            ),
        ),
        StructField("utc_offset_seconds", StringType()),
    ]
)


def decode(payloads: DataFrame, technical: bool = True) -> DataFrame:
    """One row per position of ``daily.time``; error payloads give no rows."""
    daily = F.from_json(F.col("payload"), PAYLOAD_SCHEMA).getField("daily")
    parsed = payloads.select("latitude", "longitude", "fetched_at", daily.alias("d"))
    days = parsed.select(
        "latitude", "longitude", "fetched_at", "d", F.posexplode(F.col("d").getField("time")).alias("pos", "date")
    )
    cols = [
        F.col("latitude"),
        F.col("longitude"),
        F.col("date"),
        *[lenient_double(F.get(F.col("d").getField(src), F.col("pos"))).alias(out) for out, src in VARIABLES.items()],
    ]
    if technical:
        cols += [F.col("fetched_at").alias("_fetched_at"), F.col("pos").alias("_pos")]
    return days.select(*cols)
