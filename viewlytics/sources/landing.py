"""Landing sources: CSV exports and JSON-lines event logs.

CSV exports are read by column position with a fixed all-string schema.
JSON-lines logs are handled as a table of lines ``(file_name, line_no,
line)``: each line is classified as blank, a JSON object, or rejected, and
objects are parsed by field name into the 13 bronze event strings. Lines
are parsed with ``from_json`` on the executors; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from viewlytics.schemas import (
    EVENT_COLUMNS,
    RAW_DEVICES,
    RAW_EVENTS,
    RAW_USERS,
    RAW_VIDEOS,
)
from viewlytics.session import qualified

# A value no export writes, so a quoted empty field stays the empty string
# while an unquoted empty field becomes NULL.
_NULL_SENTINEL = "\u0000<null>\u0000"

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "nullValue": _NULL_SENTINEL,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
    # A ragged row fails the read even if only some columns are used.
    "columnPruning": "false",
}


# What precedes a JSON number that stands outside strings, and the number itself. Each match begins
# where the one before it ended, so strings are always passed over whole. A number before a colon would
# be a key, which JSON does not allow, so it gets no quotes and the line is rejected.
_BARE_NUMBER = (
    r'\G((?:[^"\-0-9]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=[\s,\]}])(?!\s*:)"
)


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _read_csv(spark: SparkSession, paths: str | Sequence[str], schema) -> DataFrame:
    return spark.read.options(**_CSV_OPTIONS).schema(schema).csv(_as_list(paths))


def read_users_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Users export: six string columns by position, one header row skipped."""
    return _read_csv(spark, paths, RAW_USERS)


def read_videos_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Videos export: five string columns by position, one header row skipped."""
    return _read_csv(spark, paths, RAW_VIDEOS)


def read_devices_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Device catalogue: four string columns by position, one header row skipped."""
    return _read_csv(spark, paths, RAW_DEVICES)


def read_landing_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read JSON-lines files as ``(file_name, line_no, line)``.

    ``line_no`` is the 1-based position of the line in its file. Lines are
    numbered per file from the split offset and the order of rows within
    each split, so a file may be read by several tasks. A missing path gives
    no rows.
    """
    try:
        raw = spark.read.option("lineSep", "\n").text(_as_list(paths))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], "file_name string, line_no bigint, line string")
        raise
    tagged = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("seq"),
        F.regexp_replace(F.col("value"), "\r$", "").alias("line"),
    )
    # Lines are numbered inside each split; the sizes of the splits before it are added.
    split = ["file_name", "block_start"]
    numbered = tagged.withColumn("place", F.row_number().over(Window.partitionBy(*split).orderBy("seq")))
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy(*split).count().select(
        *split, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return numbered.join(offsets, split).select(
        "file_name", (F.col("place") + F.col("before")).cast("long").alias("line_no"), "line")


def file_names(stored: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Of the ``file_name`` values in ``stored``, those that :func:`read_landing_lines` gave for ``paths``.

    A path may be a file or the folder that holds it; it need not exist any more.
    """
    spark = stored.sparkSession

    def plain(path: str) -> Column:
        return F.regexp_replace(path, "^file:/+", "file:/")

    given = spark.createDataFrame([(qualified(spark, p),) for p in paths], "path string").select(plain("path").alias("path"))
    each = stored.select("file_name").distinct().select(
        "file_name", F.explode(F.array(plain("file_name"), F.regexp_replace(plain("file_name"), "/[^/]*$", ""))).alias("path"))
    return each.join(given, "path", "left_semi").select("file_name").distinct()


def _event_array_type() -> str:
    fields = ", ".join(f"`{c}` string" for c in EVENT_COLUMNS)
    return f"array<struct<{fields}>>"


#: The characters of white space around a line.
_SPACE = " \t\n\v\f\r"


def _stripped(line: Column) -> Column:
    return F.btrim(line, F.lit(_SPACE))


def is_blank(line: Column) -> Column:
    """Empty or only white space."""
    return _stripped(line) == ""


def _parsed_with_marker(text: Column) -> Column:
    """``text`` parsed as the first element of an array whose second element is a marker.

    If anything but one object stands before the marker, the array does not
    hold exactly these two. Numbers are put in quotes first, so they keep
    their text as written.
    """
    marker = f'{{"{EVENT_COLUMNS[0]}":"end"}}'
    return F.from_json(
        F.concat(F.lit("["), F.regexp_replace(text, _BARE_NUMBER, '$1"$2"'), F.lit(f",{marker}]")),
        _event_array_type(),
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"},
    )


def _record(text: Column) -> Column:
    """The event fields of ``text`` if it is exactly one JSON object."""
    def whole(parsed: Column) -> Column:
        ends = (F.size(parsed) == 2) & (parsed[1][EVENT_COLUMNS[0]] == F.lit("end"))
        return F.when(text.startswith("{") & text.endswith("}") & ends, parsed[0])

    return F.transform(F.array(_parsed_with_marker(text)), whole)[0]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Tag each landing line: ``kind`` is 'blank', 'object' or 'rejected'.

    Adds ``record``, the 13 event fields of a line that is exactly one JSON
    object; it is NULL for other lines.
    """
    # Inside transform, and as a generator's output, a value is computed once, however often it is used.
    held = lines.select("*", F.explode(F.transform(F.array(_stripped(F.col("line"))), _record)).alias("record"))
    return held.withColumn(
        "kind",
        F.when(F.col("record").isNotNull(), F.lit("object"))
        .when(is_blank(F.col("line")), F.lit("blank"))
        .otherwise(F.lit("rejected")),
    )


def event_records(lines: DataFrame, keep_position: bool = False) -> DataFrame:
    """Bronze event rows (13 strings) of the lines that are JSON objects."""
    classified = classify_lines(lines).where(F.col("kind") == "object")
    position = [F.col("file_name"), F.col("line_no")] if keep_position else []
    return classified.select(*position, *[F.col("record")[c].alias(c) for c in EVENT_COLUMNS])


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not exactly one JSON object, with their position."""
    return (
        classify_lines(lines)
        .where(F.col("kind") == "rejected")
        .select("file_name", "line_no", "line")
    )


def load_events_json(lines: DataFrame) -> DataFrame:
    """Bronze events from landing lines: 13 strings per JSON-object line."""
    return event_records(lines).select(*[F.col(c) for c in RAW_EVENTS.fieldNames()])


def scan_events_tolerant(lines: DataFrame) -> DataFrame:
    """Position and the four last-watched fields of every JSON-object line.

    Blank and malformed lines are skipped, never fatal; nothing is filtered
    by name or emptiness here.
    """
    return event_records(lines, keep_position=True).select(
        "file_name", "line_no", "user_id", "video_id", "timestamp", "event_name"
    )


def malformed_event_lines(lines: DataFrame, width: int = 50) -> DataFrame:
    """Rejected lines as a snippet: stripped text cut to ``width`` code points and '...'."""
    stripped = _stripped(F.col("line"))
    return rejected_lines(lines).select(
        "file_name",
        "line_no",
        F.concat(_first_code_points(stripped, width), F.lit("...")).alias("snippet"),
    )


def _first_code_points(text: Column, n: int) -> Column:
    # Spark's substring counts code points, as the snippet requires.
    return F.substring(text, 1, n)


# Reference SQL (DuckDB) of the landing-log loaders, used by the tests.
def _object_lines_sql() -> str:
    return """(SELECT *, CASE WHEN json_valid(trim(line)) THEN json_type(trim(line)) = 'OBJECT' ELSE false END AS ok
       FROM event_lines WHERE regexp_matches(line, '\\S'))"""


def event_records_sql(keep_position: bool) -> str:
    """DuckDB SQL of :func:`event_records`."""
    fields = ", ".join(
        f"CASE WHEN ok THEN json_extract_string(trim(line), '$.\"{c}\"') END AS \"{c}\"" for c in EVENT_COLUMNS
    )
    position = "file_name, line_no, " if keep_position else ""
    return f"SELECT {position}{fields} FROM {_object_lines_sql()} WHERE ok"


LOAD_EVENTS_JSON_SQL = event_records_sql(False)
EVENT_RECORDS_SQL = event_records_sql(True)
