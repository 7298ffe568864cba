"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds one Parquet dataset
per raw table (``raw_users``, ``raw_videos``, ``raw_devices``,
``raw_events``, ``event_lines``), stored as ``<data_dir>/<name>.parquet``.
Every job returns a DataFrame and leaves the action to the caller.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from viewlytics.operators import delivery as _delivery
from viewlytics.operators import anomalies, engagement, history, households as _households, keys, kpis, patterns, propensity, quality, sessions, silver
from viewlytics.operators import last_watched as _lw
from viewlytics.plans import warehouse
from viewlytics.session import ensure_utc, new_work_dir
from viewlytics.sources import landing
from viewlytics.sources.tables import Change, TableStore


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet dataset ``name`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Silver:
    """Silver models computed from the raw tables of one folder, built lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        ensure_utc(spark)
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def events(self) -> DataFrame:
        return silver.fact_events(self.raw("raw_events"))

    @property
    def videos(self) -> DataFrame:
        return silver.dim_videos(self.raw("raw_videos"))

    @property
    def users(self) -> DataFrame:
        return silver.dim_users(self.raw("raw_users"))

    @property
    def devices(self) -> DataFrame:
        return silver.dim_devices(self.raw("raw_devices"))

    @functools.cached_property
    def sessions(self) -> DataFrame:
        """The session fact, written once to a fresh warehouse folder.

        Several KPIs read it more than once. The totals are stored before
        sessions are ranked, so the events are read once.
        """
        change = Change(TableStore(self.spark, new_work_dir(self.spark, "warehouse")))
        parts = change.replace(sessions.session_parts(self.events), "silver", "session_parts")
        fact = change.replace(sessions.sessions_of_parts(parts), "silver", "fact_sessions")
        change.commit()
        return fact


def _written(spark: SparkSession, df: DataFrame, layer: str, name: str) -> DataFrame:
    """Write a table to a fresh warehouse folder and return the stored copy."""
    change = Change(TableStore(spark, new_work_dir(spark, "warehouse")))
    stored = change.replace(df, layer, name)
    change.commit()
    return stored


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, Silver(spark, data_dir).users, "silver", "dim_users")


def dim_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, Silver(spark, data_dir).videos, "silver", "dim_videos")


def dim_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, Silver(spark, data_dir).devices, "silver", "dim_devices")


def fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, Silver(spark, data_dir).events, "silver", "fact_events")


def fact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Silver(spark, data_dir).sessions


def session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_totals(Silver(spark, data_dir).events)


def session_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_first_touch(Silver(spark, data_dir).events)


def session_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_ranks(Silver(spark, data_dir).events)


def nth_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.nth_sessions(Silver(spark, data_dir).sessions, 2)


def kpi_new_user_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    kpi = kpis.kpi_new_user_conversion(Silver(spark, data_dir).sessions)
    return _written(spark, kpi, "gold", "kpi_new_user_conversion")


def conversion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.conversion_counts(Silver(spark, data_dir).sessions)


def first_session_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Silver(spark, data_dir)
    return kpis.session_genres(s.sessions, s.events, s.videos, 1)


def genre_return_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Silver(spark, data_dir)
    return kpis.genre_return_pairs(s.sessions, s.events, s.videos)


def kpi_retention_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Silver(spark, data_dir)
    return _written(spark, kpis.kpi_retention_by_genre(s.sessions, s.events, s.videos), "gold", "kpi_retention_by_genre")


def genre_retention_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.genre_retention_ranking(kpi_retention_by_genre(spark, data_dir))


def session_drop_off_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Silver(spark, data_dir)
    return kpis.session_drop_off_flags(s.sessions, s.videos)


def session_device_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Silver(spark, data_dir)
    return kpis.session_device_outcomes(s.sessions, s.events, s.videos)


def kpi_device_drop_off(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Silver(spark, data_dir)
    return _written(spark, kpis.kpi_device_drop_off(s.sessions, s.events, s.videos), "gold", "kpi_device_drop_off")


def device_drop_off_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.device_drop_off_ranking(kpi_device_drop_off(spark, data_dir))


def conversion_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Silver(spark, data_dir)
    return kpis.conversion_by_tier(s.sessions, s.users)


def conversion_by_signup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Silver(spark, data_dir)
    return kpis.conversion_by_signup_month(s.sessions, s.users)


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.sessionize_events(Silver(spark, data_dir).events)


# --- analytics -------------------------------------------------------------



def user_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.user_engagement_summary(Silver(spark, data_dir).sessions)


def continue_watching(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Silver(spark, data_dir)
    return engagement.continue_watching(s.raw("raw_events"), s.videos)


def households(spark: SparkSession, data_dir: str) -> DataFrame:
    return _households.households(read_table(spark, data_dir, "raw_events"))


def video_watch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.video_watch_stats(Silver(spark, data_dir).events)


def distinct_viewers_per_video_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.distinct_viewers_per_video_approx(Silver(spark, data_dir).events)


def top_videos_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Silver(spark, data_dir)
    return engagement.top_videos_by_genre(s.events, s.videos)


def top_users_by_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.top_users_by_watch_time(Silver(spark, data_dir).events)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.daily_active_users(Silver(spark, data_dir).events)


def daily_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.daily_active_users_approx(Silver(spark, data_dir).events)


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.hourly_event_counts(Silver(spark, data_dir).events)


def genre_watch_time_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Silver(spark, data_dir)
    return engagement.genre_watch_time_daily(s.events, s.videos)


def session_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.session_duration_percentiles(Silver(spark, data_dir).sessions)


# --- data quality ----------------------------------------------------------


def clean_and_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_and_deduplicate(read_table(spark, data_dir, "raw_events"))


def unparsed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unparsed_timestamps(read_table(spark, data_dir, "raw_events"))


def event_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_id_collisions(Silver(spark, data_dir).events)


def conflicting_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conflicting_user_rows(read_table(spark, data_dir, "raw_users"))


def late_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return quality.late_event_lines(read_table(spark, data_dir, "event_lines"))


def redelivered_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.redelivered_event_lines(read_table(spark, data_dir, "event_lines"))


def conversion_on_sessionized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return quality.conversion_on_sessionized_events(read_table(spark, data_dir, "raw_events"))


def _silver_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    s = Silver(spark, data_dir)
    return {
        "dim_users": s.users,
        "dim_videos": s.videos,
        "dim_devices": s.devices,
        "fact_events": s.events,
        "fact_sessions": s.sessions,
    }


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.audit_primary_keys(_silver_tables(spark, data_dir))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.audit_foreign_keys(_silver_tables(spark, data_dir))


# --- landing log and last watched -----------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_lines")


def load_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze events as stored; rejected lines are stored beside them."""
    change = Change(TableStore(spark, new_work_dir(spark, "warehouse")))
    events = warehouse.load_lines(change, _lines(spark, data_dir))
    change.commit()
    return events


def scan_events_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.scan_events_tolerant(_lines(spark, data_dir))


def malformed_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.malformed_event_lines(_lines(spark, data_dir))


def engagement_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lw.engagement_events(scan_events_tolerant(spark, data_dir))


def last_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lw.last_watched(engagement_events(spark, data_dir))


def last_watched_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lw.last_watched_payload(last_watched(spark, data_dir))


def post_last_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run delivery of every user's update (nothing leaves the cluster)."""
    return _delivery.post_last_watched(last_watched_payload(spark, data_dir))


def sync_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _delivery.sync_summary(post_last_watched(spark, data_dir))


def sync_last_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run sync; outcomes and malformed lines go to a fresh shared folder."""
    return warehouse.sync_last_watched(spark, _lines(spark, data_dir), new_work_dir(spark, "sync"))


# --- warehouse -------------------------------------------------------------


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver tables from the raw tables taken as bronze, in a fresh store."""
    store = TableStore(spark, new_work_dir(spark, "warehouse"))
    bronze = {n: read_table(spark, data_dir, n) for n in ("raw_users", "raw_videos", "raw_devices", "raw_events")}
    return warehouse.build_silver(spark, store, bronze)


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold tables from silver computed on the raw tables, in a fresh store."""
    store = TableStore(spark, new_work_dir(spark, "warehouse"))
    s = Silver(spark, data_dir)
    store.replace(s.videos, "silver", "dim_videos")
    store.replace(s.events, "silver", "fact_events")
    store.replace(sessions.fact_sessions(store.read("silver", "fact_events")), "silver", "fact_sessions")
    return warehouse.build_gold(spark, store)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh into a fresh store; the CSV tables are taken as loaded."""
    store = TableStore(spark, new_work_dir(spark, "warehouse"))
    return warehouse.refresh_warehouse(
        spark,
        store,
        read_table(spark, data_dir, "raw_users"),
        read_table(spark, data_dir, "raw_videos"),
        read_table(spark, data_dir, "raw_devices"),
        _lines(spark, data_dir),
    )


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gold row as it stood at the end of each landing day. The log is parsed once."""
    lines, videos = _lines(spark, data_dir), Silver(spark, data_dir).videos
    events = _written(spark, history.landed_events(lines), "silver", "landed_events")
    return history.kpi_history(events, history.landing_days(lines), videos)


# --- models ----------------------------------------------------------------


def drop_off_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.drop_off_anomalies(kpi_device_drop_off(spark, data_dir))


def retention_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Silver(spark, data_dir)
    feats = propensity.first_session_features(s.sessions, s.events, s.videos, s.users)
    return propensity.retention_propensity_model(feats)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.retention_cohorts(Silver(spark, data_dir).events)


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.peak_concurrent_sessions(Silver(spark, data_dir).events)


def videos_watched_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.videos_watched_together(Silver(spark, data_dir).events)
