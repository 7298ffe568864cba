"""Patterns across sessions: returning cohorts, peak load, and videos watched together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Of the users first active on a day, how many are active again each number of days later.

    Any event with a user and a time makes its user active on its UTC day.
    Users are reduced to their active days before anything else, so a busy
    user weighs no more than another.
    """
    timed = events.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
    days = timed.select("user_id", F.to_date("event_timestamp").alias("day")).distinct()
    cohort = F.min("day").over(Window.partitionBy("user_id"))
    counts = days.withColumn("cohort_day", cohort).groupBy(
        "cohort_day", F.date_diff("day", "cohort_day").cast("long").alias("days_later")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    # Everyone in a cohort is active on its first day.
    size = F.max("active_users").over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_users", size).select(
        "cohort_day", "days_later", "cohort_users", "active_users",
        (F.col("active_users") * 100.0 / F.col("cohort_users")).alias("retention_pct"),
    )


def peak_concurrent_sessions(events: DataFrame) -> DataFrame:
    """Per UTC day: the largest number of sessions open at one instant, and the first such instant.

    A session is open from its first to its last event, both included. It is
    counted anew in each hour it touches, so hours are independent tasks.
    """
    at = F.unix_micros("event_timestamp")
    spans = events.where(F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull()).groupBy(
        "session_id").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    hour = F.explode(F.sequence(F.floor(F.col("first") / _MICROS_PER_HOUR), F.floor(F.col("last") / _MICROS_PER_HOUR)))
    hours = spans.select("first", "last", hour.alias("hour"))
    opened = hours.groupBy("hour", F.greatest("first", F.col("hour") * _MICROS_PER_HOUR).alias("at")).agg(
        F.count(F.lit(1)).alias("opened"), F.lit(0).cast("long").alias("closed"))
    closed = hours.where(F.col("last") < (F.col("hour") + 1) * _MICROS_PER_HOUR).groupBy(
        "hour", F.col("last").alias("at")).agg(F.lit(0).cast("long").alias("opened"), F.count(F.lit(1)).alias("closed"))
    # At one instant sessions open before others close.
    order = Window.partitionBy("hour").orderBy("at", F.col("closed") > 0).rowsBetween(Window.unboundedPreceding, 0)
    running = opened.unionByName(closed).withColumn("open", F.sum(F.col("opened") - F.col("closed")).over(order))
    best = running.groupBy(F.to_date(F.timestamp_micros("at")).alias("day")).agg(
        F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("peak"))
    return best.select("day", F.col("peak.open").alias("peak_sessions"),
                       F.timestamp_micros(-F.col("peak.before")).alias("peak_at"))


def videos_watched_together(events: DataFrame, k: int = 10) -> DataFrame:
    """For each video the ``k`` others that share most of its sessions.

    Similarity is the number of sessions with both videos over those with
    either. Pairs are made inside a session, once for both directions.
    """
    watched = events.where(
        (F.col("event_name") == "watch_time") & F.col("session_id").isNotNull() & F.col("video_id").isNotNull()
    ).select("session_id", "video_id").distinct()
    totals = watched.groupBy("video_id").agg(F.count(F.lit(1)).alias("sessions"))
    other = watched.select("session_id", F.col("video_id").alias("related_video_id"))
    pairs = watched.join(other, "session_id").where("video_id < related_video_id").groupBy(
        "video_id", "related_video_id").agg(F.count(F.lit(1)).alias("shared_sessions"))
    scored = (
        pairs.join(totals, "video_id")
        .join(totals.select(F.col("video_id").alias("related_video_id"), F.col("sessions").alias("others")),
              "related_video_id")
        .withColumn("similarity", F.col("shared_sessions") / (F.col("sessions") + F.col("others") - F.col("shared_sessions")))
    )
    columns = ["shared_sessions", "similarity"]
    both = scored.select("video_id", "related_video_id", *columns).unionByName(scored.select(
        F.col("related_video_id").alias("video_id"), F.col("video_id").alias("related_video_id"), *columns))
    order = Window.partitionBy("video_id").orderBy(
        F.desc("similarity"), F.desc("shared_sessions"), "related_video_id")
    return both.withColumn("position", F.row_number().over(order).cast("long")).where(F.col("position") <= k).select(
        "video_id", "position", "related_video_id", *columns)
