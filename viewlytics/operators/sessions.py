"""The session fact and its parts: totals, first touch and per-user rank.

Sessions are the producer-supplied ``session_id``. Totals are kept per
``(session_id, user_id)`` while the first touch is per ``session_id``, so a
session id shared by two users yields two rows with one first touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlytics.functions.columns import watch_seconds
from viewlytics.operators.ordering import number_within

SESSION_COLUMNS = (
    "session_id", "user_id", "session_start_time", "session_end_time", "total_watch_time",
    "has_heart_reaction", "first_video_id", "first_device_os", "first_app_version",
    "session_rank",
)


def _with_session(events: DataFrame) -> DataFrame:
    return events.where(F.col("session_id").isNotNull())


def session_totals(events: DataFrame) -> DataFrame:
    """Bounds, watch seconds and heart flag per ``(session_id, user_id)``.

    Watch time sums ``value`` of exact ``watch_time`` events, other events
    adding 0: it is 0 with no watch event and NULL only when every event is
    a watch event with a NULL value. The heart flag is NULL only when every
    event name is NULL. Aggregated map-side before the shuffle.
    """
    return _with_session(events).groupBy("session_id", "user_id").agg(*_totals())


def _totals() -> list[Column]:
    return [
        F.min("event_timestamp").alias("session_start_time"),
        F.max("event_timestamp").alias("session_end_time"),
        F.sum(watch_seconds("event_name", "value")).alias("total_watch_time"),
        F.bool_or(F.col("event_name") == F.lit("heart")).alias("has_heart_reaction"),
    ]


def _nulls_first(c: str):
    # (is-not-null, value) sorts NULL before every value inside a struct.
    return [F.col(c).isNotNull(), F.col(c)]


def _touch() -> Column:
    """What orders a session's events for the first touch, and what the first touch holds."""
    return F.struct(
        *_nulls_first("event_timestamp"),
        *_nulls_first("video_id"),
        *_nulls_first("device_os"),
        *_nulls_first("app_version"),
    )


def session_first_touch(events: DataFrame) -> DataFrame:
    """Video, OS and app version of each session's earliest event.

    A NULL time counts as earliest; ties go to the smallest video_id, then
    device_os, then app_version, NULL first; NULL attributes are kept. One
    ``min`` over a struct per session, which combines before the shuffle
    instead of sorting every event in a window.
    """
    first = _with_session(events).groupBy("session_id").agg(F.min(_touch()).alias("first"))
    return first.select(
        "session_id",
        F.col("first.video_id").alias("first_video_id"),
        F.col("first.device_os").alias("first_device_os"),
        F.col("first.app_version").alias("first_app_version"),
    )


def rank_sessions(sessions: DataFrame) -> DataFrame:
    """Add ``session_rank``: 1..n per user by start time (NULL first), then session_id.

    NULL users are ranked together as one user. Numbering is done per user
    and UTC day of the start, so a user with a very large share of sessions
    is spread over many tasks.
    """
    order = [F.col("session_start_time").asc_nulls_first(), F.col("session_id").asc_nulls_first()]
    bucket = F.to_date("session_start_time")
    return number_within(sessions, "user_id", order, bucket, "session_rank")


def session_ranks(events: DataFrame) -> DataFrame:
    """``(session_id, user_id, session_start_time, session_rank)`` of every session."""
    totals = session_totals(events).select("session_id", "user_id", "session_start_time")
    return rank_sessions(totals).select("session_id", "user_id", "session_start_time", "session_rank")


def session_parts(events: DataFrame, *by: str) -> DataFrame:
    """Totals and earliest event per ``(session_id, user_id)``, and columns ``by``, of some events.

    Parts of several sets of events add up: see :func:`merged_parts`.
    """
    return _with_session(events).groupBy("session_id", "user_id", *by).agg(*_totals(), F.min(_touch()).alias("first"))


def merged_parts(parts: DataFrame) -> DataFrame:
    """One part per ``(session_id, user_id)``, the same as if all its events had been read at once."""
    return parts.groupBy("session_id", "user_id").agg(
        F.min("session_start_time").alias("session_start_time"),
        F.max("session_end_time").alias("session_end_time"),
        F.sum("total_watch_time").alias("total_watch_time"),
        F.bool_or("has_heart_reaction").alias("has_heart_reaction"),
        F.min("first").alias("first"),
    )


def sessions_of_parts(parts: DataFrame) -> DataFrame:
    """The session fact from one part per ``(session_id, user_id)``.

    The earliest event of a session that several users share is the earliest of theirs.
    """
    shared = parts.withColumn("first", F.min("first").over(Window.partitionBy("session_id")))
    touched = shared.select(
        "*",
        F.col("first.video_id").alias("first_video_id"),
        F.col("first.device_os").alias("first_device_os"),
        F.col("first.app_version").alias("first_app_version"),
    ).drop("first")
    return rank_sessions(touched).select(*SESSION_COLUMNS)


def fact_sessions(events: DataFrame) -> DataFrame:
    """One row per ``(session_id, user_id)``: totals, first touch and rank."""
    return sessions_of_parts(session_parts(events))


def nth_sessions(sessions: DataFrame, n: int = 2) -> DataFrame:
    """Each user's n-th session (n = 1 first sessions, n = 2 second sessions)."""
    return sessions.where(F.col("session_rank") == F.lit(n))


def _slices(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Events with a user and a time, with the slice of time (as long as the gap) that each lies in.

    Two events of one slice are less than the gap apart, so a slice never spans
    two sessions of a user.
    """
    width = max(1, int(gap_minutes) * 60_000_000)
    timed = events.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
    sliced = timed.withColumn("slice", F.floor(F.unix_micros("event_timestamp") / F.lit(width)))
    # Never null here. A join on the slice implies this filter on one side only; said for both, they share what comes before.
    return sliced.where(F.col("slice").isNotNull())


def _numbered_slices(sliced: DataFrame, gap_minutes: int) -> DataFrame:
    """First and last event, count and session number of every slice of a user.

    Events are counted before any shuffle; a user has one row for each slice at
    most, however many events there are.
    """
    found = sliced.groupBy("user_id", "slice").agg(
        F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("user_id").orderBy("slice")
    before = F.lag("last").over(in_order)
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    starts = found.withColumn("starts", (before.isNull() | (F.col("first") > before + gap)).cast("long"))
    return starts.withColumn("session_number", F.sum("starts").over(in_order)).drop("starts")


def sessionize_events(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Gap-based sessions per user, ignoring producer session ids.

    Over events with a user and a time, an event starts a session when it is
    the user's first or follows the previous event by more than the gap
    (exactly the gap continues). Returns one row per built session:
    ``user_id, session_number, session_start, session_end, event_count``.
    """
    return _numbered_slices(_slices(events, gap_minutes), gap_minutes).groupBy("user_id", "session_number").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("n").alias("event_count"),
    )


def sessionized_events(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """The input events with user and time, each tagged with its ``session_number``."""
    sliced = _slices(events, gap_minutes)
    numbers = _numbered_slices(sliced, gap_minutes).select("user_id", "slice", "session_number")
    return sliced.join(numbers, ["user_id", "slice"]).drop("slice")


# Reference SQL (DuckDB) of the session models, used by the tests. It
# follows the textbook window formulation rather than the DataFrame plan.
def _with_events(body: str) -> str:
    from viewlytics.operators.silver import FACT_EVENTS_SQL

    return f"WITH fe AS ({FACT_EVENTS_SQL}),\n{body}"


SESSIONIZE_EVENTS_SQL = _with_events("""
e AS (SELECT user_id, event_timestamp,
             lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS prev
      FROM fe WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_timestamp > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY event_timestamp
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_number
      FROM e)
SELECT user_id, CAST(session_number AS BIGINT) AS session_number, min(event_timestamp) AS session_start,
       max(event_timestamp) AS session_end, count(*) AS event_count
FROM s GROUP BY user_id, session_number""")
