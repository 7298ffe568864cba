"""Last watched video per user, from the landing event log.

The latest event is the one with the greatest timestamp **text** (byte
order), not the greatest instant: mixed formats and offsets order as text
and junk such as ``not-a-time`` beats every ISO date. Among equal texts the
earliest line wins (smallest file name, then line number). The choice is a
``max`` over a struct key, which Spark combines map-side, so a user with a
huge share of events never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlytics.functions.columns import last_watched_payload as payload_json
from viewlytics.functions.columns import present
from viewlytics.schemas import ENGAGEMENT_EVENT_NAMES


def engagement_events(scanned: DataFrame, names=ENGAGEMENT_EVENT_NAMES) -> DataFrame:
    """Scanned lines with a known engagement name and a user, video and time present."""
    return scanned.where(
        F.col("event_name").isin(list(names))
        & present("user_id")
        & present("video_id")
        & present("timestamp")
    ).select("file_name", "line_no", "user_id", "video_id", "timestamp", "event_name")


def _descending_text(c: Column) -> Column:
    """A binary key that sorts in the reverse byte order of the text ``c``.

    Every UTF-8 byte is complemented and a 0xFF terminator is appended, so a
    proper prefix sorts after its extensions, as reversed order requires.
    """
    hexed = F.hex(F.encode(c, "UTF-8"))
    flipped = F.translate(hexed, "0123456789ABCDEF", "FEDCBA9876543210")
    return F.unhex(F.concat(flipped, F.lit("FF")))


def latest_key(timestamp: Column, file_name: Column, line_no: Column) -> Column:
    """Struct whose maximum is the greatest timestamp text, then the earliest line."""
    return F.struct(
        timestamp.alias("ts"),
        _descending_text(file_name).alias("file_desc"),
        (-line_no).alias("line_desc"),
    )


def last_watched(engaged: DataFrame) -> DataFrame:
    """One row per user: the video of the latest qualifying line."""
    key = latest_key(F.col("timestamp"), F.col("file_name"), F.col("line_no"))
    best = engaged.groupBy("user_id").agg(F.max(F.struct(key.alias("k"), F.col("video_id").alias("v"))).alias("best"))
    return best.select("user_id", F.col("best.v").alias("last_watched_video_id"))


def last_watched_payload(latest: DataFrame) -> DataFrame:
    """The JSON update body for each user's last watched video."""
    return latest.select("user_id", payload_json("user_id", "last_watched_video_id").alias("payload"))


# Reference SQL (DuckDB) of the last-watched chain, used by the tests.
def _scan_sql() -> str:
    fields = ", ".join(
        f"CASE WHEN ok THEN json_extract_string(trim(line), '$.\"{c}\"') END AS \"{c}\""
        for c in ("user_id", "video_id", "timestamp", "event_name")
    )
    return f"""
cl AS (SELECT *, CASE WHEN json_valid(trim(line)) THEN json_type(trim(line)) = 'OBJECT' ELSE false END AS ok
       FROM event_lines WHERE regexp_matches(line, '\\S')),
sc AS (SELECT file_name, line_no, {fields} FROM cl WHERE ok)"""


SCAN_EVENTS_TOLERANT_SQL = "WITH " + _scan_sql() + "\nSELECT * FROM sc"

_ENGAGED = "WITH " + _scan_sql() + """,
en AS (SELECT file_name, line_no, user_id, video_id, "timestamp", event_name FROM sc
       WHERE event_name IN ('watch_time', 'like', 'heart', 'session_start')
         AND user_id <> '' AND video_id <> '' AND "timestamp" <> '')"""

ENGAGEMENT_EVENTS_SQL = _ENGAGED + "\nSELECT * FROM en"

LAST_WATCHED_SQL = _ENGAGED + """
SELECT user_id, video_id AS last_watched_video_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" DESC, file_name, line_no) AS rn FROM en)
WHERE rn = 1"""

MALFORMED_EVENT_LINES_SQL = """
SELECT file_name, line_no, substring(trim(line, E' \\t\\r\\n\\f\\v'), 1, 50) || '...' AS snippet
FROM event_lines
WHERE regexp_matches(line, '\\S') AND NOT CASE WHEN json_valid(trim(line)) THEN json_type(trim(line)) = 'OBJECT' ELSE false END"""
