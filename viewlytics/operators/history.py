"""The gold KPIs as they stood after each landing day.

A late event changes what was published before, so every count is kept as a
series of changes: a session, or a user's first sessions, counts from the day
its state came about until the day that state changed. Work grows with the
number of such changes and not with days times sessions. Only the summed changes
per KPI row, a small table, are spread over the days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlytics.functions.columns import drop_off_threshold, elapsed_hours, is_drop_off, reached_watch_time, safe_percent
from viewlytics.operators import sessions, silver
from viewlytics.schemas import EVENT_COLUMNS
from viewlytics.sources import landing

#: The end of what has not changed since.
OPEN = date(9999, 12, 31)
KEYS = ("genre", "device_os", "app_version")


def landing_date(file_name: str = "file_name") -> Column:
    """The date after ``date=`` in a landing file's name; null without a real one."""
    return F.nullif(F.regexp_extract(file_name, r"date=(\d{4}-\d{2}-\d{2})(?!\d)", 1), F.lit("")).try_cast("date")


def landing_days(lines: DataFrame) -> list[date]:
    """The landing dates of all files, in order."""
    days = lines.select(landing_date().alias("day")).where("day is not null").distinct()
    return sorted(r["day"] for r in days.collect())


def landed_events(lines: DataFrame) -> DataFrame:
    """Typed events with their ``landing_date``; files without one are left out."""
    dated = lines.withColumn("landing_date", landing_date()).where("landing_date is not null")
    records = landing.classify_lines(dated).where("kind = 'object'").select(
        "landing_date", *[F.col("record")[c].alias(c) for c in EVENT_COLUMNS])
    return silver.fact_events(records, keep=("landing_date",))


def _until(*keys: str) -> Column:
    """When the next state of the same key begins."""
    return F.coalesce(F.lead("landing_date").over(Window.partitionBy(*keys).orderBy("landing_date")), F.lit(OPEN))


def session_versions(parts: DataFrame) -> DataFrame:
    """Every state that a row of the session fact has been in, with ``since`` and ``until`` (exclusive)."""
    so_far = Window.partitionBy("session_id", "user_id").orderBy("landing_date")
    return parts.select(
        "session_id", "user_id", F.col("landing_date").alias("since"), _until("session_id", "user_id").alias("until"),
        F.min("session_start_time").over(so_far).alias("session_start_time"),
        F.sum("total_watch_time").over(so_far).alias("total_watch_time"))


def first_two_sessions(versions: DataFrame) -> DataFrame:
    """Each user's sessions of rank 1 and 2, anew for every day on which the user's sessions changed.

    Of sessions that begin and end on the same days only the first two can
    matter. They are picked before the shuffle, so a user with very many
    sessions moves few rows.
    """
    order = [F.col("session_start_time").asc_nulls_first(), F.col("session_id")]
    alike = Window.partitionBy("user_id", "since", "until").orderBy(*order)
    few = versions.withColumn("place", F.row_number().over(alike)).where("place <= 2").drop("place")
    days = F.array_sort(F.collect_set("since").over(Window.partitionBy("user_id")))
    moments = F.transform("days", lambda d, i: F.struct(d.alias("since"), F.coalesce(
        F.get("days", i + 1), F.lit(OPEN)).alias("until")))
    held = F.filter(moments, lambda m: (m["since"] >= F.col("since")) & (m["since"] < F.col("until")))
    each = few.withColumn("days", days).withColumn("moment", F.explode(held)).drop("since", "until", "days").select(
        "*", "moment.*").drop("moment")
    ranked = each.withColumn("session_rank", F.row_number().over(Window.partitionBy("user_id", "since").orderBy(*order)))
    return ranked.where("session_rank <= 2")


def _change(day: Column, exists: Column | int, total: Column | int, hits: Column | int) -> Column:
    numbers = {"exists": exists, "total": total, "hits": hits}
    return F.struct(day.alias("day"), *[(F.lit(v) if isinstance(v, int) else v).cast("long").alias(k) for k, v in numbers.items()])


def _changes(df: DataFrame, table: str, *changes: Column) -> DataFrame:
    keys = [F.col(k) if k in df.columns else F.lit(None).cast("string").alias(k) for k in KEYS]
    each = df.select(F.lit(table).alias("table_name"), *keys, F.explode(F.array(*changes)).alias("change"))
    return each.select("table_name", *KEYS, "change.*").where(F.col("day") < F.lit(OPEN))


def _conversion(firsts: DataFrame, seconds: float) -> DataFrame:
    hit = F.coalesce(reached_watch_time("total_watch_time", seconds), F.lit(False)).cast("long")
    return _changes(firsts.where("session_rank = 1"), "kpi_new_user_conversion",
                    _change(F.col("since"), 0, 1, hit), _change(F.col("until"), 0, -1, -hit))


def _retention(firsts: DataFrame, events: DataFrame, videos: DataFrame, hours: int) -> DataFrame:
    watched = events.where("session_id is not null and video_id is not null").groupBy("session_id", "video_id").agg(
        F.min("landing_date").alias("seen"))
    genres = videos.where("video_id is not null").select("video_id", "genre").distinct()
    met = firsts.join(watched, "session_id").where("seen < until").join(genres, "video_id")
    seen = F.greatest("since", "seen")

    def of(rank: int, value: Column) -> Column:
        return F.when(F.col("session_rank") == rank, value)

    found = met.groupBy("user_id", "since", "until", "genre").agg(
        F.min(of(1, seen)).alias("first_seen"), F.min(of(2, seen)).alias("second_seen"),
        F.max(of(1, F.col("session_start_time"))).alias("first_start"),
        F.max(of(2, F.col("session_start_time"))).alias("second_start")).where("first_seen is not null")
    known = F.col("user_id").isNotNull()
    soon = elapsed_hours("first_start", "second_start") <= hours
    hit = F.coalesce(known & F.col("genre").isNotNull() & F.col("second_seen").isNotNull() & soon, F.lit(False)).cast("long")
    return _changes(found, "kpi_retention_by_genre",
                    _change(F.col("first_seen"), 1, known, 0), _change(F.greatest("first_seen", "second_seen"), 0, 0, hit),
                    _change(F.col("until"), -1, -known.cast("long"), -hit))


def _drop_off(versions: DataFrame, parts: DataFrame, events: DataFrame, videos: DataFrame, fraction: float) -> DataFrame:
    # A session's first touch may come from any of the users that share it.
    touched = parts.groupBy("session_id", "landing_date").agg(F.min("first").alias("first"))
    so_far = Window.partitionBy("session_id").orderBy("landing_date")
    touches = touched.select("session_id", F.col("landing_date").alias("touched"), _until("session_id").alias("touched_until"),
                             F.min("first").over(so_far)["video_id"].alias("video_id"))
    used = events.where("session_id is not null").groupBy("session_id", "device_os", "app_version").agg(
        F.min("landing_date").alias("seen"))
    lengths = videos.where("video_id is not null").select("video_id", "duration_seconds")
    begin, end = F.greatest("since", "touched", "seen"), F.least("until", "touched_until")
    rows = versions.join(touches, "session_id").where("since < touched_until and touched < until").join(
        lengths, "video_id").join(used, "session_id").withColumns({"begin": begin, "end": end}).where("begin < end")
    low = is_drop_off("total_watch_time", drop_off_threshold("duration_seconds", fraction))
    hit = F.coalesce(low, F.lit(False)).cast("long")
    return _changes(rows, "kpi_device_drop_off", _change(F.col("begin"), 1, 1, hit), _change(F.col("end"), -1, -1, -hit))


def kpi_history(events: DataFrame, days: list[date], videos: DataFrame, seconds: float = 30.0, hours: int = 72,
                fraction: float = 0.01) -> DataFrame:
    """All rows of the three gold tables as a load of the files up to each of ``days`` gives them.

    ``events`` are typed events with the ``landing_date`` of their file, ``days``
    all landing dates, ``videos`` the typed catalogue. Columns: ``landing_date``,
    ``table_name``, the row's keys, and ``total``, ``hits`` and ``rate_pct``. The
    conversion row exists on every day; without days there are no rows.
    """
    spark = events.sparkSession
    parts = sessions.session_parts(events, "landing_date")
    versions = session_versions(parts)
    firsts = first_two_sessions(versions)
    always = spark.createDataFrame(
        [("kpi_new_user_conversion", None, None, None, d, 1, 0, 0) for d in days[:1]],
        "table_name string, genre string, device_os string, app_version string, day date, exists long, total long, hits long")
    changes = always.unionByName(_conversion(firsts, seconds)).unionByName(
        _retention(firsts, events, videos, hours)).unionByName(_drop_off(versions, parts, events, videos, fraction))
    daily = changes.groupBy("table_name", *KEYS, "day").agg(*[F.sum(c).alias(c) for c in ("exists", "total", "hits")])
    row = Window.partitionBy("table_name", *KEYS).orderBy("day")
    standing = daily.select("table_name", *KEYS, "day", F.coalesce(F.lead("day").over(row), F.lit(OPEN)).alias("until"),
                            *[F.sum(c).over(row).alias(c) for c in ("exists", "total", "hits")]).where("exists > 0")
    calendar = F.array(*map(F.lit, days)).cast("array<date>")
    held = F.filter(calendar, lambda d: (d >= F.col("day")) & (d < F.col("until")))
    return standing.select(F.explode(held).alias("landing_date"), "table_name", *KEYS, "total", "hits",
                           safe_percent("hits", "total").alias("rate_pct"))
