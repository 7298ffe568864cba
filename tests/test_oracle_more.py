"""Analytics, reports and the last-watched chain against DuckDB SQL."""

import pytest

from oracle import assert_same, data_dir, duck
from viewlytics import jobs
from viewlytics.operators import engagement, last_watched, quality

CASES = [
    ("video_watch_stats", engagement.VIDEO_WATCH_STATS_SQL),
    ("top_videos_by_genre", engagement.TOP_VIDEOS_BY_GENRE_SQL),
    ("top_users_by_watch_time", engagement.TOP_USERS_BY_WATCH_TIME_SQL),
    ("daily_active_users", engagement.DAILY_ACTIVE_USERS_SQL),
    ("hourly_event_counts", engagement.HOURLY_EVENT_COUNTS_SQL),
    ("genre_watch_time_daily", engagement.GENRE_WATCH_TIME_DAILY_SQL),
    ("clean_and_deduplicate", quality.CLEAN_AND_DEDUPLICATE_SQL),
    ("unparsed_timestamps", quality.UNPARSED_TIMESTAMPS_SQL),
    ("event_id_collisions", quality.EVENT_ID_COLLISIONS_SQL),
    ("conflicting_user_rows", quality.CONFLICTING_USER_ROWS_SQL),
    ("redelivered_event_lines", quality.REDELIVERED_EVENT_LINES_SQL),
    ("scan_events_tolerant", last_watched.SCAN_EVENTS_TOLERANT_SQL),
    ("engagement_events", last_watched.ENGAGEMENT_EVENTS_SQL),
    ("last_watched", last_watched.LAST_WATCHED_SQL),
    ("malformed_event_lines", last_watched.MALFORMED_EVENT_LINES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, sql):
    folder = data_dir(sf)
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, duck(folder), sql)
