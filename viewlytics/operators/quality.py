"""Data-quality reports and the cleaning step of the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.functions.columns import reached_watch_time, safe_percent, safe_timestamp, trim_blank_to_null
from viewlytics.operators.sessions import sessionized_events
from viewlytics.operators.silver import fact_events
from viewlytics.sources.landing import classify_lines, is_blank
from viewlytics.schemas import EVENT_COLUMNS


def clean_and_deduplicate(raw_events: DataFrame) -> DataFrame:
    """Trim every column, turn blanks into NULL, and keep each distinct row once.

    Not keyed on any id: rows differing in any column all stay.
    """
    cleaned = raw_events.select(*[trim_blank_to_null(c).alias(c) for c in EVENT_COLUMNS])
    return cleaned.distinct()


def unparsed_timestamps(raw_events: DataFrame) -> DataFrame:
    """Raw event-time texts that parse to no instant, with how many rows carry each."""
    return (
        raw_events.where(safe_timestamp("timestamp").isNull())
        .groupBy(F.col("timestamp").alias("timestamp_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _shared_keys(df: DataFrame, key: str) -> DataFrame:
    # Count identical rows first (combined map-side), then per key: rows and
    # distinct versions, with no distinct-aggregate expansion.
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = versions.groupBy(key).agg(
        F.sum("__n").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_key.where(F.col(key).isNotNull() & (F.col("row_count") > 1))


def event_id_collisions(events: DataFrame) -> DataFrame:
    """Event keys held by several rows, with how many of those rows differ."""
    return _shared_keys(events, "event_id")


def conflicting_user_rows(raw_users: DataFrame) -> DataFrame:
    """User ids on several user rows, with how many distinct versions exist."""
    return _shared_keys(raw_users, "user_id")


def late_event_lines(lines: DataFrame) -> DataFrame:
    """Per landing file: JSON-object lines, unparsed times and lines older than the file's hour.

    A file's hour comes from ``date=YYYY-MM-DD/hour=HH`` in its name.
    """
    objects = classify_lines(lines).where(F.col("kind") == "object")
    day = F.regexp_extract("file_name", r"date=(\d{4}-\d{2}-\d{2})/hour=(\d{2})", 1)
    hour = F.regexp_extract("file_name", r"date=(\d{4}-\d{2}-\d{2})/hour=(\d{2})", 2)
    file_hour = F.when(day != "", safe_timestamp(F.concat(day, F.lit("T"), hour, F.lit(":00:00Z"))))
    ts = safe_timestamp(F.col("record.timestamp"))
    return objects.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("object_lines"),
        F.count_if(ts.isNull()).alias("unparsed_lines"),
        F.count_if(ts < file_hour).alias("late_lines"),
    )


def redelivered_event_lines(lines: DataFrame) -> DataFrame:
    """Line texts delivered more than once: first occurrence and number of copies.

    Lines are grouped by a SHA-256 digest of their exact text, so only a
    32-byte key and the position move in the shuffle, not the text itself.
    """
    keyed = lines.where(~is_blank(F.col("line"))).select(
        F.sha2(F.col("line"), 256).alias("digest"),
        F.struct("file_name", "line_no").alias("pos"),
    )
    grouped = keyed.groupBy("digest").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") >= 2).select(
        F.col("first.file_name").alias("first_file_name"),
        F.col("first.line_no").alias("first_line_no"),
        "copies",
    )


def conversion_on_sessionized_events(raw_events: DataFrame, seconds: float = 30.0, gap_minutes: int = 30) -> DataFrame:
    """First-session conversion on cleaned events with gap-based sessions.

    A built session's watch total sums ``watch_time`` values (NULLs ignored),
    is 0 without watch events and NULL when all their values are NULL.
    """
    typed = fact_events(clean_and_deduplicate(raw_events))
    tagged = sessionized_events(typed, gap_minutes)
    is_watch = F.col("event_name") == F.lit("watch_time")
    per_session = tagged.groupBy("user_id", "session_number").agg(
        F.when(F.count_if(is_watch) == 0, F.lit(0.0))
        .otherwise(F.sum(F.when(is_watch, F.col("value"))))
        .alias("total")
    )
    first = per_session.where(F.col("session_number") == 1)
    counts = first.agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(reached_watch_time("total", seconds)).alias("converted"),
    )
    return counts.select("users", "converted", safe_percent("converted", "users").alias("percentage"))


# Reference SQL (DuckDB) of the reports, used by the tests.
def _events_sql(body: str) -> str:
    from viewlytics.operators.silver import FACT_EVENTS_SQL

    return f"WITH fe AS ({FACT_EVENTS_SQL}),\n{body}"


_CLEAN = ", ".join(
    f"nullif(trim(\"{c}\", E' \\t\\r\\n'), '') AS \"{c}\"" for c in EVENT_COLUMNS
)

CLEAN_AND_DEDUPLICATE_SQL = f"SELECT DISTINCT {_CLEAN} FROM raw_events"

UNPARSED_TIMESTAMPS_SQL = _events_sql("""
r AS (SELECT "timestamp", md5(session_id || "timestamp" || event_name) AS k FROM raw_events)
SELECT r."timestamp" AS timestamp_text, count(*) AS rows
FROM raw_events r
WHERE NOT coalesce(regexp_matches(r."timestamp",
        '^\\d{4}-\\d{1,2}-\\d{1,2}([T ]\\d{1,2}:\\d{1,2}(:\\d{1,2}(\\.\\d{1,9})?)?)?(Z|[+-]\\d{2}:\\d{2})?$')
      AND try_cast(CASE WHEN regexp_matches(r."timestamp", '(Z|[+-]\\d{2}:\\d{2})$') THEN r."timestamp"
                        ELSE r."timestamp" || 'Z' END AS TIMESTAMPTZ) IS NOT NULL, false)
GROUP BY 1""")

EVENT_ID_COLLISIONS_SQL = _events_sql("""
d AS (SELECT event_id, count(*) AS n FROM fe WHERE event_id IS NOT NULL
      GROUP BY ALL HAVING true),
v AS (SELECT DISTINCT * FROM fe WHERE event_id IS NOT NULL)
SELECT d.event_id, d.n AS row_count, (SELECT count(*) FROM v WHERE v.event_id = d.event_id) AS distinct_rows
FROM d WHERE d.n > 1""")

CONFLICTING_USER_ROWS_SQL = """
WITH d AS (SELECT user_id, count(*) AS n FROM raw_users GROUP BY user_id),
v AS (SELECT DISTINCT * FROM raw_users)
SELECT d.user_id, d.n AS row_count, (SELECT count(*) FROM v WHERE v.user_id = d.user_id) AS distinct_rows
FROM d WHERE d.n > 1 AND d.user_id IS NOT NULL"""

REDELIVERED_EVENT_LINES_SQL = """
SELECT arg_min(file_name, (file_name, line_no)) AS first_file_name,
       arg_min(line_no, (file_name, line_no)) AS first_line_no, count(*) AS copies
FROM event_lines WHERE regexp_matches(line, '\\S')
GROUP BY line HAVING count(*) >= 2"""


def _late_lines_sql() -> str:
    from viewlytics.operators.silver import instant_sql
    from viewlytics.sources.landing import _object_lines_sql

    pattern = "'date=(\\d{4}-\\d{2}-\\d{2})/hour=(\\d{2})'"
    file_hour = (
        f"CASE WHEN regexp_extract(file_name, {pattern}, 1) <> '' THEN "
        f"CAST(regexp_extract(file_name, {pattern}, 1) || ' ' || regexp_extract(file_name, {pattern}, 2) "
        f"|| ':00:00' AS TIMESTAMP) END"
    )
    ts = "CASE WHEN ok THEN json_extract_string(trim(line), '$.\"timestamp\"') END"
    return f"""
WITH o AS (SELECT file_name, {ts} AS ts, {file_hour} AS fh FROM {_object_lines_sql()} WHERE ok),
p AS (SELECT file_name, {instant_sql('ts')} AS t, fh FROM o)
SELECT file_name, count(*) AS object_lines, count(*) FILTER (WHERE t IS NULL) AS unparsed_lines,
       count(*) FILTER (WHERE t < fh) AS late_lines
FROM p GROUP BY file_name"""


LATE_EVENT_LINES_SQL = _late_lines_sql()


def _sessionized_conversion_sql() -> str:
    from viewlytics.operators.silver import fact_events_sql

    return f"""
WITH fe AS ({fact_events_sql("(" + CLEAN_AND_DEDUPLICATE_SQL + ")")}),
e AS (SELECT user_id, event_timestamp, event_name, value,
             lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS prev
      FROM fe WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_timestamp > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY event_timestamp
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
      FROM e),
t AS (SELECT user_id, n,
             CASE WHEN count(*) FILTER (WHERE event_name = 'watch_time') = 0 THEN 0.0
                  ELSE sum(value) FILTER (WHERE event_name = 'watch_time') END AS total
      FROM s GROUP BY user_id, n)
SELECT count(*) AS users,
       count(*) FILTER (WHERE total >= 30 AND NOT isnan(total)) AS converted,
       count(*) FILTER (WHERE total >= 30 AND NOT isnan(total)) * 100.0::DOUBLE / nullif(count(*), 0) AS percentage
FROM t WHERE n = 1"""


CONVERSION_ON_SESSIONIZED_EVENTS_SQL = _sessionized_conversion_sql()
