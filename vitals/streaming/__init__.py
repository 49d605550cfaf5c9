"""Incremental ingestion with Structured Streaming.

Newly landed raw files are read as a stream; each micro-batch is decoded and
merged into the keyed bronze tables with ``foreachBatch``.  The merge keeps
the latest copy of each key by delivery time, so the final tables do not
depend on how deliveries were batched, replayed, stopped or restarted, and a
micro-batch re-run after a failure changes nothing.  No watermark is used:
corrections and late samples may be of any age.
"""

from vitals.streaming.ingest import (
    IngestStream,
    apple_exports_stream,
    google_pages_stream,
    heart_rate_daily_stream,
    heart_rate_samples_stream,
    weather_stream,
    withings_stream,
)

__all__ = [
    "IngestStream",
    "apple_exports_stream",
    "google_pages_stream",
    "heart_rate_daily_stream",
    "heart_rate_samples_stream",
    "weather_stream",
    "withings_stream",
]
