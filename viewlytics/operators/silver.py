"""Silver star schema: typed dimensions and the event fact.

Each model is a projection of its bronze table: no row is removed, so the
models are narrow transformations with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.functions.columns import (
    parse_day_first_date,
    safe_timestamp,
    strict_double,
    strict_long,
    surrogate_key,
)


def dim_users(raw_users: DataFrame) -> DataFrame:
    """Users with the day/month/year signup text parsed to a date (NULL when invalid)."""
    return raw_users.select(
        "user_id",
        parse_day_first_date("signup_date").alias("signup_date"),
        "subscription_tier",
        "age_group",
        "gender",
        "email",
    )


def dim_videos(raw_videos: DataFrame) -> DataFrame:
    """Videos with an integer duration; non-integer duration text fails the job."""
    return raw_videos.select(
        "video_id",
        "title",
        "genre",
        strict_long("duration_seconds").alias("duration_seconds"),
        "patent_id",
    )


def dim_devices(raw_devices: DataFrame) -> DataFrame:
    """Devices keyed by the MD5 of device, os, model and os_version joined bare.

    The key is not unique (parts can run together) and is NULL when any part
    is; the key audit reports both.
    """
    return raw_devices.select(
        F.col("device").alias("device_type"),
        "os",
        "model",
        "os_version",
        surrogate_key("device", "os", "model", "os_version").alias("device_pk"),
    )


def fact_events(raw_events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed events: surrogate key, parsed instant and numeric value.

    ``event_id`` hashes session_id, the raw timestamp text and event_name, so
    same-instant events of one session share it. A bad timestamp gives NULL;
    a value that is not a number fails the job. Columns in ``keep`` come along.
    """
    return raw_events.select(
        surrogate_key("session_id", "timestamp", "event_name").alias("event_id"),
        "session_id",
        "user_id",
        "video_id",
        "event_name",
        safe_timestamp("timestamp").alias("event_timestamp"),
        strict_double("value").alias("value"),
        "device_os",
        "app_version",
        *keep,
    )


# Reference SQL (DuckDB) of the silver models over the raw tables, used by
# the tests to check the DataFrame versions row for row.
_ISO_INSTANT_SQL = r"'^\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:\d{2})?$'"



def instant_sql(text: str) -> str:
    """DuckDB expression parsing event-time text as :func:`safe_timestamp` does."""
    return (
        f"CASE WHEN regexp_matches({text}, {_ISO_INSTANT_SQL}) "
        f"THEN timezone('UTC', try_cast(CASE WHEN regexp_matches({text}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') "
        f"THEN {text} ELSE {text} || 'Z' END AS TIMESTAMPTZ)) END"
    )


def fact_events_sql(source: str = "raw_events") -> str:
    """DuckDB SQL of :func:`fact_events` over ``source`` (a table name or subquery)."""
    return f"""
SELECT md5(session_id || "timestamp" || event_name) AS event_id,
       session_id, user_id, video_id, event_name,
       {instant_sql('"timestamp"')} AS event_timestamp,
       CAST(value AS DOUBLE) AS value,
       device_os, app_version
FROM {source}
"""


FACT_EVENTS_SQL = fact_events_sql()

DIM_USERS_SQL = r"""
SELECT user_id,
       CASE WHEN regexp_matches(trim(signup_date, E' \t\r\n'), '^\d{1,2}/\d{1,2}/\d{4}$')
            THEN try_strptime(trim(signup_date, E' \t\r\n'), '%d/%m/%Y')::DATE END AS signup_date,
       subscription_tier, age_group, gender, email
FROM raw_users
"""

DIM_VIDEOS_SQL = """
SELECT video_id, title, genre, CAST(duration_seconds AS BIGINT) AS duration_seconds, patent_id
FROM raw_videos
"""

DIM_DEVICES_SQL = """
SELECT device AS device_type, os, model, os_version,
       md5(device || os || model || os_version) AS device_pk
FROM raw_devices
"""
