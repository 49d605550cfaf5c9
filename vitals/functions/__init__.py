"""Column builders shared by the decoders and the models.

Every function here takes and returns :class:`pyspark.sql.Column` objects, so
all work stays inside Spark's generated code; none evaluates Python per row.
"""

from vitals.functions.keys import content_key, point_id
from vitals.functions.numbers import (
    duration_seconds,
    float_text,
    lenient_double,
    lenient_long,
    scaled_value,
)
from vitals.functions.time import (
    civil_date_text,
    epoch_utc_date_text,
    minute_boundaries,
    offset_day,
    parse_zoned,
    round_half_away,
    utc_wall_clock,
    wall_clock_day,
)

__all__ = [
    "civil_date_text",
    "content_key",
    "duration_seconds",
    "epoch_utc_date_text",
    "float_text",
    "lenient_double",
    "lenient_long",
    "minute_boundaries",
    "offset_day",
    "parse_zoned",
    "point_id",
    "round_half_away",
    "scaled_value",
    "utc_wall_clock",
    "wall_clock_day",
]
