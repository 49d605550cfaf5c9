"""Connectors: download raw pages and payloads on the executors.

A download is described by one row of a request DataFrame (a person, a data
type, a date chunk or a location).  Requests are spread over a bounded number
of tasks (to respect the providers' rate limits) and each task performs its
requests with an HTTP function supplied by the caller, returning the raw
responses as rows.  A request that fails gives a row with its ``error``, and
the others go on.  :func:`land` writes the responses once, before anything
reads them; ids are derived from the request, so a retry lands the same ids.

Bearer tokens travel in the request rows and are never part of the output.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from vitals.sources.requests import chunk_ranges
from vitals.sources.withings import KNOWN_CODES

# (method, url, query parameters, JSON or form body, headers) -> (status, text)
HttpCall = Callable[[str, str, dict, dict | None, dict], tuple[int, str]]

GOOGLE_API = "https://health.googleapis.com/v4"
WITHINGS_API = "https://wbsapi.withings.net"
WEATHER_ARCHIVE_API = "https://archive-api.open-meteo.com/v1/archive"

PAGE_SIZE = 1000
ROLLUP_LOOKBACK_DAYS = 90
ROLLUP_CHUNK_DAYS = 14
WITHINGS_LOOKBACK_DAYS = 730
WEATHER_START = "2018-01-01"
WEATHER_VARIABLES = "temperature_2m_max,temperature_2m_min,precipitation_sum,pressure_msl_mean"

PAGE_SCHEMA = StructType(
    [
        StructField("subject_id", LongType()),
        StructField("data_type", StringType()),
        StructField("fetch_id", LongType()),
        StructField("page_no", IntegerType()),
        StructField("page_token", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)
WEATHER_SCHEMA = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("fetched_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)
WITHINGS_SCHEMA = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("subject_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", LongType()),
        StructField("payload", StringType()),
    ]
)


def urllib_http(retries: int = 3, timeout: float = 30.0) -> HttpCall:
    """An HTTP function built on the standard library, retrying server errors,
    rate limits and network errors."""

    def call(method: str, url: str, params: dict, body: dict | None, headers: dict) -> tuple[int, str]:
        full = url + ("?" + urllib.parse.urlencode(params) if params else "")
        data = None
        hdrs = dict(headers)
        if body is not None:
            if hdrs.get("Content-Type") == "application/x-www-form-urlencoded":
                data = urllib.parse.urlencode(body).encode()
            else:
                data = json.dumps(body).encode()
                hdrs.setdefault("Content-Type", "application/json")
        for attempt in range(retries + 1):
            req = urllib.request.Request(full, data=data, headers=hdrs, method=method)
            try:
                with urllib.request.urlopen(req, timeout=timeout) as resp:
                    return resp.status, resp.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                if err.code < 500 and err.code != 429 or attempt == retries:
                    return err.code, err.read().decode("utf-8", "replace")
            except OSError:
                if attempt == retries:
                    raise
            time.sleep(2**attempt)
        raise RuntimeError("unreachable")

    return call


ERROR = StructField("error", StringType())
ARROW_TYPES = {
    LongType(): pa.int64(), IntegerType(): pa.int32(), DoubleType(): pa.float64(), StringType(): pa.string(),
    TimestampType(): pa.timestamp("us", "UTC"),
}


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _run(requests: DataFrame, fetch_one, schema: StructType, tasks: int | None) -> DataFrame:
    """Apply ``fetch_one(record) -> iterable of dicts`` to every request row.

    Responses leave the task one by one.  What a request raises becomes its
    ``error`` row, after the pages it had got."""
    full = StructType([*schema.fields, ERROR])
    arrow = pa.schema([(f.name, ARROW_TYPES[f.dataType]) for f in full.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rec in batch.to_pylist():
                try:
                    for row in fetch_one(rec):
                        yield pa.RecordBatch.from_pylist([row], arrow)
                except Exception as exc:  # one bad request must not stop the rest
                    known = {k: v for k, v in rec.items() if k in schema.names}
                    yield pa.RecordBatch.from_pylist([known | {"fetched_at": _now(), "error": f"{type(exc).__name__}: {exc}"}], arrow)

    spread = requests.repartition(tasks) if tasks else requests
    return spread.mapInArrow(run, full)


def land(downloads: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Download everything once into ``path``; returns the stored responses and
    the stored failures."""
    downloads.write.parquet(path)
    stored = downloads.sparkSession.read.schema(downloads.schema).parquet(path)
    return stored.where("error is null").drop("error"), stored.where("error is not null")


def _check(status: int, text: str, what: str) -> dict:
    if status != 200:
        raise RuntimeError(f"{what}: HTTP {status}: {text[:200]}")
    return json.loads(text)


def _paged(http: HttpCall, rec: dict, request_page, data_type: str) -> Iterator[dict]:
    token = None
    page_no = 0
    while True:
        status, text = request_page(token)
        body = _check(status, text, f"{data_type} page {page_no} of subject {rec['subject_id']}")
        yield {
            "subject_id": rec["subject_id"], "data_type": data_type, "fetch_id": rec["fetch_id"],
            "page_no": page_no, "page_token": token, "fetched_at": _now(), "payload": text,
        }
        token = body.get("nextPageToken")
        page_no += 1
        if not token:
            return


def _with_fetch_id(requests: DataFrame, run_token: str, *key: str) -> DataFrame:
    return requests.withColumn("fetch_id", F.xxhash64(F.lit(run_token), *[F.col(k) for k in key]))


def _with_page_id(pages: DataFrame) -> DataFrame:
    return pages.select(F.xxhash64("fetch_id", "page_no").alias("page_id"), *PAGE_SCHEMA.names, "error")


def fetch_data_points(
    requests: DataFrame, http: HttpCall, run_token: str, tasks: int | None = None
) -> DataFrame:
    """All points of each requested (subject, data type), following page tokens.

    ``requests`` has ``subject_id, data_type, access_token``.  Returns landed
    pages in the ``google_pages`` layout, one chain of pages per request.
    """
    req = _with_fetch_id(requests, run_token, "subject_id", "data_type")

    def fetch_one(rec: dict) -> Iterator[dict]:
        url = f"{GOOGLE_API}/users/me/dataTypes/{rec['data_type']}/dataPoints"
        headers = {"Authorization": f"Bearer {rec['access_token']}"}

        def page(token):
            params = {"pageSize": PAGE_SIZE}
            if token:
                params["pageToken"] = token
            return http("GET", url, params, None, headers)

        yield from _paged(http, rec, page, rec["data_type"])

    return _with_page_id(_run(req, fetch_one, PAGE_SCHEMA, tasks))


def rollup_chunks(requests: DataFrame, today: dt.date) -> DataFrame:
    """The default rollup window, today − 90 days to tomorrow, in 14-day chunks."""
    start = today - dt.timedelta(days=ROLLUP_LOOKBACK_DAYS)
    end = today + dt.timedelta(days=1)
    ranged = requests.withColumn("start_date", F.lit(start)).withColumn("end_date", F.lit(end))
    return chunk_ranges(ranged, chunk_days=F.lit(ROLLUP_CHUNK_DAYS))


def _civil(d: dt.date) -> dict:
    """A civil date and time at midnight, as the API's ranges state it."""
    return {"date": {"year": d.year, "month": d.month, "day": d.day}}


def fetch_daily_rollups(
    requests: DataFrame, http: HttpCall, run_token: str, today: dt.date | None = None,
    data_type: str = "heart-rate", tasks: int | None = None,
) -> DataFrame:
    """Daily rollups per subject, one paged request per 14-day chunk.

    ``requests`` has ``subject_id, access_token``.
    """
    chunks = rollup_chunks(requests, today or dt.date.today())
    req = _with_fetch_id(chunks, run_token, "subject_id", "chunk_start")

    def fetch_one(rec: dict) -> Iterator[dict]:
        url = f"{GOOGLE_API}/users/me/dataTypes/{data_type}/dataPoints:dailyRollUp"
        headers = {"Authorization": f"Bearer {rec['access_token']}"}
        body = {"range": {"start": _civil(rec["chunk_start"]), "end": _civil(rec["chunk_end"])}, "windowSizeDays": 1}

        def page(token):
            b = dict(body, pageToken=token) if token else body
            return http("POST", url, {}, b, headers)

        yield from _paged(http, rec, page, data_type)

    return _with_page_id(_run(req, fetch_one, PAGE_SCHEMA, tasks))


def fetch_weather(
    locations: DataFrame, http: HttpCall, run_token: str, today: dt.date | None = None, tasks: int | None = None
) -> DataFrame:
    """Daily weather of each location from 2018-01-01 (or ``start_date``) to
    today, dates in the location's own time zone.  ``locations`` has
    ``latitude, longitude`` and optionally ``start_date``."""
    end = (today or dt.date.today()).isoformat()
    req = _with_fetch_id(locations, run_token, "latitude", "longitude")
    has_start = "start_date" in locations.columns

    def fetch_one(rec: dict) -> Iterator[dict]:
        start = str(rec["start_date"]) if has_start and rec.get("start_date") else WEATHER_START
        params = {"latitude": rec["latitude"], "longitude": rec["longitude"], "daily": WEATHER_VARIABLES,
                  "timezone": "auto", "start_date": start, "end_date": end}
        status, text = http("GET", WEATHER_ARCHIVE_API, params, None, {})
        _check(status, text, f"weather at {rec['latitude']},{rec['longitude']}")
        yield {"fetch_id": rec["fetch_id"], "latitude": rec["latitude"], "longitude": rec["longitude"],
               "fetched_at": _now(), "payload": text}

    return _run(req, fetch_one, WEATHER_SCHEMA, tasks)


def fetch_withings(
    requests: DataFrame, http: HttpCall, run_token: str, now: dt.datetime | None = None, tasks: int | None = None
) -> DataFrame:
    """Each subject's real measures (category 1) of the last 730 days for the
    twelve known codes, one request each.  ``requests`` has ``subject_id,
    access_token``.  A non-zero provider ``status`` is an error."""
    start = int(((now or _now()) - dt.timedelta(days=WITHINGS_LOOKBACK_DAYS)).replace(tzinfo=dt.timezone.utc).timestamp())
    req = _with_fetch_id(requests, run_token, "subject_id")

    def fetch_one(rec: dict) -> Iterator[dict]:
        form = {"action": "getmeas", "meastypes": ",".join(str(c) for c in KNOWN_CODES),
                "category": 1, "startdate": start}
        headers = {"Authorization": f"Bearer {rec['access_token']}",
                   "Content-Type": "application/x-www-form-urlencoded"}
        status, text = http("POST", f"{WITHINGS_API}/measure", {}, form, headers)
        body = _check(status, text, f"withings measures of subject {rec['subject_id']}")
        code = int(body.get("status", -1))
        yield {"fetch_id": rec["fetch_id"], "subject_id": rec["subject_id"], "fetched_at": _now(), "status": code,
               "payload": text, "error": f"status {code}" if code else None}

    return _run(req, fetch_one, WITHINGS_SCHEMA, tasks)
