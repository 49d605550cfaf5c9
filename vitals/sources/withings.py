"""Decoder for Withings body-measure downloads.

A download is ``{"status": 0, "body": {"measuregrps": [...]}}``; each group
has a ``grpid``, an epoch-seconds ``date`` and a list of measures
``{"value", "type", "unit"}`` worth ``value × 10^unit``.  Each group becomes
one wide row with a column per known measure code; other codes go to a map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from vitals.functions import epoch_utc_date_text, lenient_long, scaled_value

# Measure code -> column name of the wide table (the provider's twelve codes).
MEASURE_COLUMNS = {
    1: "poids_kg",
    5: "masse_maigre_kg",
    6: "taux_graisse_pct",
    8: "masse_grasse_kg",
    9: "tension_diastolique",
    10: "tension_systolique",
    11: "pouls",
    12: "temperature",
    54: "spo2_pct",
    76: "masse_musculaire_kg",
    77: "hydratation_kg",
    88: "masse_osseuse_kg",
}
KNOWN_CODES = tuple(MEASURE_COLUMNS)
COLUMNS = ["subject_id", "grpid", "date", "unix_date", *MEASURE_COLUMNS.values(), "extra_measures"]
KEY = ("subject_id", "grpid")
MERGE_ORDER = ("_fetched_at", "_pos")

_MEASURE = StructType([StructField(n, StringType()) for n in ("value", "type", "unit")])
PAYLOAD_SCHEMA = StructType(
    [
        StructField("status", StringType()),
        StructField(
            "body",
            StructType(
                [
                    StructField(
                        "measuregrps",
                        ArrayType(
                            StructType(
                                [
                                    StructField("grpid", StringType()),
                                    StructField("date", StringType()),
                                    StructField("measures", ArrayType(_MEASURE)),
                                ]
                            )
                        ),
                    )
                ]
            ),
        ),
    ]
)


_TYPED_MEASURES = ArrayType(StructType([StructField("type", LongType()), StructField("value", DoubleType())]))


def parsed(payloads: DataFrame) -> DataFrame:
    """Payload rows with their parsed status: ``fetch_id, subject_id, fetched_at, status, doc``."""
    doc = F.from_json(F.col("payload"), PAYLOAD_SCHEMA)
    return payloads.select(
        "fetch_id", "subject_id", "fetched_at", lenient_long(doc.getField("status")).alias("status"), doc.alias("doc")
    )


def ok() -> Column:
    """Condition on :func:`parsed` rows: the download succeeded."""
    return F.col("status") == 0


def groups(parsed_payloads: DataFrame) -> DataFrame:
    """One row per measure group of the successful downloads:
    ``subject_id, fetched_at, pos, grpid, date, measures`` with typed measures."""
    g = parsed_payloads.where(ok()).select(
        "subject_id",
        "fetched_at",
        F.posexplode(F.col("doc").getField("body").getField("measuregrps")).alias("pos", "g"),
    )
    typed = F.transform(
        F.col("g").getField("measures"),
        lambda m: F.struct(
            lenient_long(m.getField("type")).alias("type"),
            scaled_value(lenient_long(m.getField("value")), lenient_long(m.getField("unit"))).alias("value"),
        ),
    )
    return g.select(
        "subject_id",
        "fetched_at",
        "pos",
        F.coalesce(F.col("g").getField("grpid").try_cast("long"), lenient_long(F.col("g").getField("grpid"))).alias("grpid"),
        lenient_long(F.col("g").getField("date")).alias("unix_date"),
        F.coalesce(typed, F.array().cast(_TYPED_MEASURES)).alias("measures"),
    )


def _last_value(measures: Column, code: Column | int) -> Column:
    code_col = F.lit(code) if isinstance(code, int) else code
    return F.try_element_at(F.filter(measures, lambda m: m.getField("type") == code_col), F.lit(-1)).getField("value")


def wide_rows(grp: DataFrame, technical: bool = True) -> DataFrame:
    """Measure groups to wide bronze rows; a repeated code keeps its last value."""
    m = F.col("measures")
    known = F.array(*[F.lit(c) for c in KNOWN_CODES])
    unknown = F.filter(m, lambda x: ~F.array_contains(known, x.getField("type")) & x.getField("type").isNotNull())
    codes = F.array_distinct(F.transform(unknown, lambda x: x.getField("type")))
    extras = F.map_from_entries(
        F.transform(
            codes,
            lambda c: F.struct(
                F.concat(F.lit("type_"), c.cast("string")).alias("key"),
                F.try_element_at(F.filter(unknown, lambda x: x.getField("type") == c), F.lit(-1)).getField("value").alias("value"),
            ),
        )
    )
    cols = [
        F.col("subject_id"),
        F.col("grpid"),
        epoch_utc_date_text(F.col("unix_date")).alias("date"),
        F.col("unix_date"),
        *[_last_value(m, code).alias(name) for code, name in MEASURE_COLUMNS.items()],
        extras.alias("extra_measures"),
    ]
    if technical:
        cols += [F.col("fetched_at").alias("_fetched_at"), F.col("pos").alias("_pos")]
    return grp.select(*cols)


def decode(payloads: DataFrame, technical: bool = True) -> DataFrame:
    """Successful downloads to wide bronze rows (not yet deduplicated)."""
    return wide_rows(groups(parsed(payloads)), technical)


def errors(payloads: DataFrame) -> DataFrame:
    """Downloads whose status is not 0 (or unreadable): ``fetch_id, subject_id, fetched_at, status``."""
    p = parsed(payloads)
    return p.where(~F.coalesce(ok(), F.lit(False))).select("fetch_id", "subject_id", "fetched_at", "status")
