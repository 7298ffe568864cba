"""Fixed schemas of the bronze tables and names shared across layers."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType


def all_strings(*names: str) -> StructType:
    """A flat schema of nullable string columns, in the given order."""
    return StructType([StructField(n, StringType(), True) for n in names])


USER_COLUMNS = ("user_id", "signup_date", "subscription_tier", "age_group", "gender", "email")
VIDEO_COLUMNS = ("video_id", "title", "genre", "duration_seconds", "patent_id")
DEVICE_COLUMNS = ("device", "os", "model", "os_version")
# The 13 fields of a landing event record, in bronze column order.
EVENT_COLUMNS = (
    "timestamp", "account_id", "video_id", "user_id", "event_name", "value", "device",
    "app_version", "device_os", "network_type", "ip", "country", "session_id",
)

RAW_USERS = all_strings(*USER_COLUMNS)
RAW_VIDEOS = all_strings(*VIDEO_COLUMNS)
RAW_DEVICES = all_strings(*DEVICE_COLUMNS)
RAW_EVENTS = all_strings(*EVENT_COLUMNS)

BRONZE_SCHEMAS = {
    "raw_users": RAW_USERS,
    "raw_videos": RAW_VIDEOS,
    "raw_devices": RAW_DEVICES,
    "raw_events": RAW_EVENTS,
}

# Columns of the landing-log line table: where a line came from and its text.
LINE_COLUMNS = ("file_name", "line_no", "line")

# Event names the last-watched job treats as engagement with a video.
ENGAGEMENT_EVENT_NAMES = ("watch_time", "like", "heart", "session_start")
