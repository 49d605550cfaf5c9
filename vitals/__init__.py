"""vitals: health, body-measurement and weather data on Spark.

Raw API pages, JSON payloads and XML exports are decoded into keyed bronze
tables, kept current with idempotent upserts (batch or Structured Streaming),
and turned into daily silver tables, a gold exercise table and data-quality
reports, for any number of people at once.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
