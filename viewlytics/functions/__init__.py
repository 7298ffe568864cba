"""Column expressions shared by the operators."""

from viewlytics.functions.columns import (
    drop_off_threshold,
    elapsed_hours,
    is_drop_off,
    last_watched_payload,
    parse_day_first_date,
    present,
    reached_watch_time,
    safe_percent,
    safe_timestamp,
    strict_double,
    strict_long,
    surrogate_key,
    trim_blank_to_null,
    watch_seconds,
)
