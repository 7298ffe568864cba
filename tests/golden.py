"""A small hand-checked landing dataset with the awkward cases in it.

All rows are made up for the tests.
"""

from viewlytics.schemas import RAW_DEVICES, RAW_EVENTS, RAW_USERS, RAW_VIDEOS

USERS = [
    ("u1", "01/02/2024", "free", "18-24", "f", "u1@example.com"),
    ("u2", "1/2/2024", "premium", "25-34", "m", "u2@example.com"),
    ("u3", "31/02/2024", "free", "35-44", "x", "u3@example.com"),
    ("u4", "2024-02-01", "free", "18-24", "f", "u4@example.com"),
    ("u5", "", "premium", "25-34", "m", "u5@example.com"),
    ("u6", "29/02/2024", "free", "35-44", "x", "u6@example.com"),
]

VIDEOS = [
    ("v1", 'The "Pilot", Part 1', "drama", "1000", "p1"),
    ("v2", "Laughs", "comedy", "600", "p2"),
    ("v3", "Untitled", None, "200", "p3"),
    ("v4", "Live", "news", None, "p4"),
]

DEVICES = [
    ("phone", "ios", "x1", "17"),
    ("phone", "ios", "x", "117"),
    ("tv", "android", None, "12"),
]

# (session_id, user_id, timestamp, event_name, video_id, value, device_os, app_version)
_EVENTS = [
    ("s1a", "u1", "2024-03-01T10:30:00Z", "session_start", "v1", None, "ios", "1.0"),
    ("s1a", "u1", "2024-03-01T10:31:00Z", "watch_time", "v1", "20", "ios", "1.0"),
    ("s1a", "u1", "2024-03-01T10:32:00Z", "watch_time", "v2", "10", "android", "2.0"),
    ("s1b", "u1", "2024-03-04T11:29:59Z", "heart", "v1", "99", "ios", "1.0"),
    ("s2a", "u2", "2024-03-01T10:30:00Z", "watch_time", "v1", "10", "ios", "1.0"),
    ("s2b", "u2", "2024-03-04T11:30:00Z", "watch_time", "v1", "9.5", "android", "2.0"),
    ("s2b", "u2", "2024-03-04T11:40:00Z", "session_end", "v2", None, "android", "2.0"),
    ("s3a", "u3", "2024-03-01T08:00:00Z", "session_start", None, None, "web", "1.0"),
    ("s3a", "u3", "2024-03-01T08:01:00Z", "watch_time", "v3", "45", "web", "1.0"),
    ("s3b", "u3", "2024-03-02T08:00:00Z", "watch_time", "v3", None, "web", "1.0"),
    ("s4a", "u4", "2024-03-01T09:00:00Z", "like", "v4", None, "web", "1.0"),
    ("s4a", "u4", "2024-03-01T09:05:00Z", "like", "v1", None, "web", "1.0"),
    ("s4a", "u4", "2024-03-01T09:05:00Z", "like", "v2", None, "web", "1.0"),
    ("s5a", "u5", "not-a-time", "watch_time", "v2", "1", "android", "2.0"),
    ("s5b", "u5", "2024-03-01T12:00:00Z", "watch_time", "v2", "60", "android", "2.0"),
    ("s5b", "u5", "2024-03-01T12:05:00Z", "like", "v9", None, "android", "2.0"),
]


def event_row(session_id, user_id, ts, name, video, value, os_, version):
    # Column order of the bronze events table; unused fields are NULL.
    return (ts, None, video, user_id, name, value, None, version, os_, None, None, None, session_id)


EVENTS = [event_row(*e) for e in _EVENTS]


def frames(spark):
    return {
        "raw_users": spark.createDataFrame(USERS, RAW_USERS),
        "raw_videos": spark.createDataFrame(VIDEOS, RAW_VIDEOS),
        "raw_devices": spark.createDataFrame(DEVICES, RAW_DEVICES),
        "raw_events": spark.createDataFrame(EVENTS, RAW_EVENTS),
    }


def lines(spark):
    """The events as a landing log of JSON lines, in file order."""
    import json

    from viewlytics.schemas import EVENT_COLUMNS

    rows = []
    for i, e in enumerate(EVENTS, start=1):
        record = {c: v for c, v in zip(EVENT_COLUMNS, e) if v is not None}
        rows.append(("landing/events/date=2024-03-01/hour=00/events-p00.jsonl", i, json.dumps(record)))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
