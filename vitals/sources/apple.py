"""Decoders for Apple Health XML exports.

An export is one ``HealthData`` document whose data sit in attributes:
``Record`` elements (at any depth, including inside ``Correlation``),
``Workout`` elements with ``WorkoutStatistics`` children, and one
``ActivitySummary`` per day.

Each export is parsed once, on the executors and piece by piece, into a table of
elements that all three bronze tables are built from.  Exports come as a table
or as files, which may be larger than an executor's memory.  A cut-off or
malformed file contributes nothing and harms no other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from xml.parsers import expat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.functions import content_key, lenient_double

ROOT_CLOSE = r"</HealthData>\s*$"

RECORD_COLUMNS = ["subject_id", "record_id", "type", "source_name", "unit", "value", "value_text",
                  "creation_date", "start_date", "end_date"]
WORKOUT_COLUMNS = ["subject_id", "workout_id", "workout_type", "source_name", "start_date", "end_date",
                   "total_distance_km", "total_energy_kcal"]
SUMMARY_COLUMNS = ["subject_id", "date", "active_energy_kcal", "active_energy_goal_kcal", "exercise_minutes",
                   "exercise_goal_minutes", "stand_hours", "stand_goal_hours"]
RECORD_KEY = ("subject_id", "record_id")
WORKOUT_KEY = ("subject_id", "workout_id")
SUMMARY_KEY = ("subject_id", "date")
# The latest export wins, then the later element in the file.
MERGE_ORDER = ("_exported_at", "_pos")

# HealthKit identifiers the workout totals fall back to.
DISTANCE_STATISTIC = "HKQuantityTypeIdentifierDistanceWalkingRunning"
ENERGY_STATISTIC = "HKQuantityTypeIdentifierActiveEnergyBurned"


ATTRIBUTES = {
    "Record": ("type", "sourceName", "unit", "value", "creationDate", "startDate", "endDate"),
    "Workout": ("workoutActivityType", "sourceName", "startDate", "endDate", "totalDistance", "totalEnergyBurned"),
    "ActivitySummary": ("dateComponents", "activeEnergyBurned", "activeEnergyBurnedGoal", "appleExerciseTime",
                        "appleExerciseTimeGoal", "appleStandHours", "appleStandHoursGoal"),
}
"""The elements that are read, and their attributes."""
ELEMENTS = ("element string, _pos bigint, attributes map<string, string>, statistics array<struct<type: string, sum: string>>, "
            "export_id bigint, subject_id bigint, _exported_at timestamp")
ROOT = "HealthData"
FILE_PATH = r"subject_id=(-?\d+)/exported_at=(-?\d+)/export_id=(-?\d+)/[^/]+\.xml$"
"""Where an export lies: by person, time of export (microseconds since 1970, UTC) and number."""
PIECE = 1 << 20
"""Bytes of a file that are parsed before their elements are handed on."""
TASK_BYTES = 128 * 1024 * 1024
"""Most bytes of export files that one task reads (a single larger file still stays whole)."""


def _start_tags(element: str) -> Column:
    """Number of complete start tags of ``element`` in the text."""
    return F.regexp_count(F.col("xml"), F.lit(rf"<{element}(?:[\s/][^<>]*)?>")).cast("long")


def completeness(exports: DataFrame) -> DataFrame:
    """One row per export: whether it ends with its closing root tag, and how
    many Record, Workout and ActivitySummary start tags it holds (a cut-off
    file counts what precedes the cut)."""
    return exports.select(
        "export_id",
        "subject_id",
        F.col("xml").rlike(ROOT_CLOSE).alias("complete"),
        _start_tags("Record").alias("records"),
        _start_tags("Workout").alias("workouts"),
        _start_tags("ActivitySummary").alias("summaries"),
    )


def complete_exports(exports: DataFrame) -> DataFrame:
    return exports.where(F.col("xml").rlike(ROOT_CLOSE))


class _Export:
    """Parses one export piece by piece.  The last element, ``HealthData``, stands
    for the file itself and comes only if the whole file was well-formed."""

    def __init__(self):
        self.ended, self.open, self.count, self.failed = [], [], 0, False
        self.parser = expat.ParserCreate("UTF-8")
        self.parser.StartElementHandler, self.parser.EndElementHandler = self._start, self._end

    def _start(self, name: str, attributes: dict[str, str]) -> None:
        self.count += 1
        if name == "WorkoutStatistics" and self.open and self.open[-1][0] == "Workout":
            self.open[-1][3].append({"type": attributes.get("type"), "sum": attributes.get("sum")})
        kept = {a: attributes[a] for a in ATTRIBUTES.get(name, ()) if a in attributes}
        self.open.append((name, self.count, kept, []))

    def _end(self, name: str) -> None:
        element = self.open.pop()
        if name in ATTRIBUTES:
            self.ended.append(element)

    def feed(self, piece: bytes | memoryview, last: bool = False) -> list[tuple[str, int, dict, list]]:
        """Name, position, attributes and statistics of the elements that end in ``piece``."""
        if not self.failed:
            try:
                self.parser.Parse(piece, last)
                if last:
                    self.ended.append((ROOT, self.count + 1, {}, []))
            except expat.ExpatError:
                self.failed = True
        ended, self.ended = self.ended, []
        return ended


def _element_rows(found: list[tuple[str, int, dict, list]], **about: pa.Scalar) -> pa.RecordBatch:
    names, places, attributes, statistics = zip(*found)
    return pa.RecordBatch.from_arrays([
        pa.array(names), pa.array(places, pa.int64()), pa.array([list(a.items()) for a in attributes], pa.map_(pa.string(), pa.string())),
        pa.array(statistics, pa.list_(pa.struct([("type", pa.string()), ("sum", pa.string())]))), *(pa.repeat(x, len(found)) for x in about.values()),
    ], names=["element", "_pos", "attributes", "statistics", *about])


def elements(exports: DataFrame) -> DataFrame:
    """The elements of all complete exports, at any depth, with their position in
    the file (see :data:`ELEMENTS`).  Use them through :func:`well_formed`."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                document, export = memoryview(batch["xml"][i].as_buffer()), _Export()
                for at in range(0, len(document), PIECE):
                    if found := export.feed(document[at : at + PIECE], at + PIECE >= len(document)):
                        yield _element_rows(found, export_id=batch["export_id"][i], subject_id=batch["subject_id"][i], _exported_at=batch["exported_at"][i])

    return complete_exports(exports).select("export_id", "subject_id", "exported_at", "xml").mapInArrow(parse, ELEMENTS)


def well_formed(found: DataFrame) -> DataFrame:
    """Elements of the exports that were parsed to their end without an error."""
    return found.join(found.where(F.col("element") == ROOT).select("export_id"), "export_id", "left_semi")


def _listed(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.xml").load(folder)


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    """export_id and subject_id of the export files anywhere under ``folder``, empty
    ones too.  Files are found by :data:`FILE_PATH`; none at all is an error."""
    found = [re.search(FILE_PATH, path) for path in _listed(spark, folder).inputFiles()]  # names alone
    files = [(int(place[3]), int(place[1])) for place in found if place]
    if not files:
        raise FileNotFoundError(f"no Apple export under {folder}")
    return spark.createDataFrame(files, "export_id bigint, subject_id bigint")


def file_elements(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`elements` of the export files under ``folder``, read as streams.

    Spark's text reader cuts a file at every ``>``, so neither a file nor a long
    line is ever held whole, and a file stays in one task, in its order.
    """
    largest = _listed(spark, folder).agg(F.max("length")).first()[0] or 0
    whole = spark.newSession()  # with settings of its own, which keep the reader from splitting files
    whole.conf.set("spark.sql.session.timeZone", "UTC")
    whole.conf.set("spark.sql.files.maxPartitionBytes", str(max(TASK_BYTES, largest + 1)))
    whole.conf.set("spark.sql.files.openCostInBytes", str(largest + 1))
    texts = whole.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.xml").option("lineSep", ">").text(folder)
    texts = texts.select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, export, about, size, read = None, None, {}, 0, 0

        def finished() -> Iterator[pa.RecordBatch]:
            # Whether the file ends with a ">" shows in its size alone; the reader drops
            # a byte order mark, which has three bytes.
            if export is not None and (found := export.feed(b">" if (size - read) % 3 == 1 else b"", True)):
                yield _element_rows(found, **about)

        for batch in batches:
            paths = batch["path"].dictionary_encode()
            codes = paths.indices.to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(codes)) + 1), batch.num_rows]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                here, text = paths.dictionary[int(codes[a])].as_py(), b">".join(batch["value"].slice(a, b - a).cast(pa.binary()).to_pylist())
                if here != path:
                    yield from finished()
                    path, export, size, read = here, _Export(), batch["size"][a].as_py(), 0
                    subject, exported, number = map(int, re.search(FILE_PATH, here).groups())
                    about = {"export_id": pa.scalar(number), "subject_id": pa.scalar(subject), "_exported_at": pa.scalar(exported, pa.timestamp("us", "UTC"))}
                else:
                    text = b">" + text
                read += len(text)
                if found := export.feed(text):
                    yield _element_rows(found, **about)
        yield from finished()

    return texts.where(F.col("path").rlike(FILE_PATH)).mapInArrow(parse, ELEMENTS)


def _attributes(found: DataFrame, element: str) -> DataFrame:
    """The elements of one name, with a column ``_<name>`` for each attribute."""
    return found.where(F.col("element") == element).select(
        "subject_id", "_exported_at", "_pos", "statistics", *[F.col("attributes")[a].alias(f"_{a}") for a in ATTRIBUTES[element]])


def records(found: DataFrame) -> DataFrame:
    """Record elements to bronze rows (not yet deduplicated)."""
    return _attributes(found, "Record").select(
        "subject_id",
        content_key("_type", "_sourceName", "_startDate", "_endDate", "_value").alias("record_id"),
        F.col("_type").alias("type"),
        F.col("_sourceName").alias("source_name"),
        F.col("_unit").alias("unit"),
        lenient_double("_value").alias("value"),
        F.col("_value").alias("value_text"),
        F.col("_creationDate").alias("creation_date"),
        F.col("_startDate").alias("start_date"),
        F.col("_endDate").alias("end_date"),
        "_exported_at",
        "_pos",
    )


def workout_total(attribute: str, statistic_type: str) -> Column:
    """The total attribute if it is a non-zero number, else the ``sum`` of the
    first direct statistic child of ``statistic_type`` (NULL if none)."""
    direct = F.nullif(lenient_double(attribute), F.lit(0.0))
    first = F.get(F.filter(F.col("statistics"), lambda s: s.getField("type") == statistic_type), 0)
    return F.coalesce(direct, lenient_double(first.getField("sum")))


def workouts(found: DataFrame) -> DataFrame:
    """Workout elements to bronze rows (not yet deduplicated)."""
    return _attributes(found, "Workout").select(
        "subject_id",
        content_key("_workoutActivityType", "_sourceName", "_startDate", "_endDate").alias("workout_id"),
        F.col("_workoutActivityType").alias("workout_type"),
        F.col("_sourceName").alias("source_name"),
        F.col("_startDate").alias("start_date"),
        F.col("_endDate").alias("end_date"),
        workout_total("_totalDistance", DISTANCE_STATISTIC).alias("total_distance_km"),
        workout_total("_totalEnergyBurned", ENERGY_STATISTIC).alias("total_energy_kcal"),
        "_exported_at",
        "_pos",
    )


def summaries(found: DataFrame) -> DataFrame:
    """ActivitySummary elements to bronze rows (not yet deduplicated)."""
    return _attributes(found, "ActivitySummary").select(
        "subject_id",
        F.col("_dateComponents").alias("date"),
        lenient_double("_activeEnergyBurned").alias("active_energy_kcal"),
        lenient_double("_activeEnergyBurnedGoal").alias("active_energy_goal_kcal"),
        lenient_double("_appleExerciseTime").alias("exercise_minutes"),
        lenient_double("_appleExerciseTimeGoal").alias("exercise_goal_minutes"),
        lenient_double("_appleStandHours").alias("stand_hours"),
        lenient_double("_appleStandHoursGoal").alias("stand_goal_hours"),
        "_exported_at",
        "_pos",
    )
