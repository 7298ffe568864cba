"""Engagement analytics over the silver events and sessions.

Per-user and per-video profiles, top-k lists, daily and hourly volumes, and
approximate variants for dashboards over very large volumes. Aggregations
are combined map-side before the shuffle, so a heavy key (the shared kiosk
account, a popular video) only contributes one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlytics.operators.silver import fact_events



def _is_watch():
    return F.col("event_name") == F.lit("watch_time")


def user_engagement_summary(sessions: DataFrame) -> DataFrame:
    """Per user: sessions, first and last session start, watch time, heart sessions."""
    return (
        sessions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.min("session_start_time").alias("first_session_start"),
            F.max("session_start_time").alias("last_session_start"),
            F.sum("total_watch_time").alias("total_watch_time"),
            F.count_if(F.col("has_heart_reaction")).alias("heart_sessions"),
        )
    )


def _watch_events(events: DataFrame) -> DataFrame:
    return events.where(_is_watch() & F.col("video_id").isNotNull())


def video_watch_stats(events: DataFrame) -> DataFrame:
    """Per video with watch events: events, seconds, distinct viewers and sessions."""
    return _watch_events(events).groupBy("video_id").agg(
        F.count(F.lit(1)).alias("watch_events"),
        F.sum("value").alias("total_watch_seconds"),
        F.count_distinct("user_id").alias("distinct_viewers"),
        F.count_distinct("session_id").alias("sessions"),
    )


def _distinct_users() -> Column:
    """Estimated number of distinct users, from a sketch of 2^14 registers."""
    return F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(14))).cast("double")


def distinct_viewers_per_video_approx(events: DataFrame) -> DataFrame:
    """Per video with watch events: HyperLogLog estimate of distinct viewers.

    The standard error is below 1%, for small groups too.
    """
    return _watch_events(events).groupBy("video_id").agg(
        _distinct_users().alias("viewers_estimate")
    )


def top_videos_by_genre(events: DataFrame, videos: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most watched videos of each genre by seconds watched.

    Ordered by seconds descending (NULL last), then video_id. The window's
    ``row_number() <= k`` filter lets Spark keep only the top ``k`` per genre
    in each task before the shuffle.
    """
    stats = video_watch_stats(events).select("video_id", "total_watch_seconds")
    genres = videos.where(F.col("video_id").isNotNull()).select("video_id", "genre").distinct()
    paired = stats.join(genres, "video_id")
    order = Window.partitionBy("genre").orderBy(
        F.col("total_watch_seconds").desc_nulls_last(), F.col("video_id").asc()
    )
    ranked = paired.withColumn("position", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("position") <= k).select(
        "genre", "position", "video_id", "total_watch_seconds"
    )


def top_users_by_watch_time(events: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the most seconds watched, with their position.

    ``orderBy(...).limit(k)`` runs as a per-task top-k merged on one task, so
    only ``k`` rows per task move.
    """
    totals = (
        events.where(_is_watch() & F.col("user_id").isNotNull() & F.col("value").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("value").alias("total_watch_seconds"))
    )
    top = totals.orderBy(F.col("total_watch_seconds").desc(), F.col("user_id").asc()).limit(k)
    order = Window.orderBy(F.col("total_watch_seconds").desc(), F.col("user_id").asc())
    return top.select(
        F.row_number().over(order).cast("long").alias("position"), "user_id", "total_watch_seconds"
    )


def _timed(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_timestamp").isNotNull())


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC day: distinct active users and all events."""
    return _timed(events).groupBy(F.to_date("event_timestamp").alias("day")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("events"),
    )


def daily_active_users_approx(events: DataFrame) -> DataFrame:
    """Per UTC day: HyperLogLog estimate of active users, and exact events.

    One sketch per day is merged across tasks, so no per-user rows are
    shuffled.
    """
    return _timed(events).groupBy(F.to_date("event_timestamp").alias("day")).agg(
        _distinct_users().alias("active_users_estimate"),
        F.count(F.lit(1)).alias("events"),
    )


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Events per UTC hour and exact event name (NULL is a name)."""
    return _timed(events).groupBy(
        F.date_trunc("hour", "event_timestamp").alias("hour_start"), "event_name"
    ).agg(F.count(F.lit(1)).alias("events"))


def genre_watch_time_daily(events: DataFrame, videos: DataFrame) -> DataFrame:
    """Per UTC day and genre: seconds watched and distinct viewers."""
    genres = videos.where(F.col("video_id").isNotNull()).select("video_id", "genre").distinct()
    watched = _timed(events).where(_is_watch() & F.col("video_id").isNotNull())
    joined = watched.join(genres, "video_id")
    return joined.groupBy(F.to_date("event_timestamp").alias("day"), "genre").agg(
        F.sum("value").alias("watch_seconds"),
        F.count_distinct("user_id").alias("viewers"),
    )


def session_duration_percentiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of session length in seconds.

    ``percentile_approx`` returns observed durations with a rank error of at
    most ``n / accuracy``; sketches are merged across tasks.
    """
    seconds = (
        F.unix_micros("session_end_time") - F.unix_micros("session_start_time")
    ).cast("double") / F.lit(1_000_000.0)
    timed = sessions.where(
        F.col("session_start_time").isNotNull() & F.col("session_end_time").isNotNull()
    ).select(seconds.alias("d"))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return timed.agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def continue_watching(raw_events: DataFrame, videos: DataFrame) -> DataFrame:
    """Each user's started but unfinished videos, the one watched last first.

    Re-sent events count once. A video listed with several lengths has the
    greatest; one without a length is left out. A user has at most one row for
    each video of the catalogue.
    """
    sent = raw_events.where(
        (F.col("event_name") == "watch_time") & F.col("user_id").isNotNull() & F.col("video_id").isNotNull()).distinct()
    watched = fact_events(sent).groupBy("user_id", "video_id").agg(
        F.sum("value").alias("watched_seconds"), F.max("event_timestamp").alias("last_watched_at"))
    lengths = videos.groupBy("video_id").agg(F.max("duration_seconds").alias("duration_seconds"))
    open_ = watched.join(lengths, "video_id").where(
        (F.col("watched_seconds") > 0) & (F.col("watched_seconds") < F.col("duration_seconds")))
    latest = Window.partitionBy("user_id").orderBy(F.col("last_watched_at").desc_nulls_last(), "video_id")
    return open_.select(
        "user_id", F.row_number().over(latest).cast("long").alias("position"), "video_id", "watched_seconds",
        "duration_seconds", "last_watched_at")


# Reference SQL (DuckDB) of the exact analytics, used by the tests.
def _events_sql(body: str) -> str:
    from viewlytics.operators.silver import FACT_EVENTS_SQL

    return f"WITH fe AS ({FACT_EVENTS_SQL}),\n{body}"


VIDEO_WATCH_STATS_SQL = _events_sql("""
x AS (SELECT 1)
SELECT video_id, count(*) AS watch_events, sum(value) AS total_watch_seconds,
       count(DISTINCT user_id) AS distinct_viewers, count(DISTINCT session_id) AS sessions
FROM fe WHERE event_name = 'watch_time' AND video_id IS NOT NULL GROUP BY video_id""")

TOP_VIDEOS_BY_GENRE_SQL = _events_sql("""
st AS (SELECT video_id, sum(value) AS total_watch_seconds FROM fe
       WHERE event_name = 'watch_time' AND video_id IS NOT NULL GROUP BY video_id),
g AS (SELECT DISTINCT video_id, genre FROM raw_videos),
r AS (SELECT g.genre, st.video_id, st.total_watch_seconds,
             row_number() OVER (PARTITION BY g.genre ORDER BY st.total_watch_seconds DESC NULLS LAST, st.video_id)
               AS position
      FROM st JOIN g ON st.video_id = g.video_id)
SELECT genre, position, video_id, total_watch_seconds FROM r WHERE position <= 10""")

TOP_USERS_BY_WATCH_TIME_SQL = _events_sql("""
t AS (SELECT user_id, sum(value) AS total_watch_seconds FROM fe
      WHERE event_name = 'watch_time' AND user_id IS NOT NULL AND value IS NOT NULL GROUP BY user_id)
SELECT * FROM (SELECT row_number() OVER (ORDER BY total_watch_seconds DESC, user_id) AS position,
                      user_id, total_watch_seconds FROM t) WHERE position <= 100""")

DAILY_ACTIVE_USERS_SQL = _events_sql("""
x AS (SELECT 1)
SELECT CAST(event_timestamp AS DATE) AS day, count(DISTINCT user_id) AS active_users, count(*) AS events
FROM fe WHERE event_timestamp IS NOT NULL GROUP BY 1""")

HOURLY_EVENT_COUNTS_SQL = _events_sql("""
x AS (SELECT 1)
SELECT date_trunc('hour', event_timestamp) AS hour_start, event_name, count(*) AS events
FROM fe WHERE event_timestamp IS NOT NULL GROUP BY 1, 2""")

GENRE_WATCH_TIME_DAILY_SQL = _events_sql("""
g AS (SELECT DISTINCT video_id, genre FROM raw_videos)
SELECT CAST(e.event_timestamp AS DATE) AS day, g.genre, sum(e.value) AS watch_seconds,
       count(DISTINCT e.user_id) AS viewers
FROM fe e JOIN g ON e.video_id = g.video_id
WHERE e.event_name = 'watch_time' AND e.event_timestamp IS NOT NULL
GROUP BY 1, 2""")
