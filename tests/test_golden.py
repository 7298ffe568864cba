"""The hand-worked dataset: session fact, KPIs, last watched and key audits."""

import datetime as dt

import pytest

import golden
from viewlytics.operators import keys, last_watched, sessions, silver
from viewlytics.sources import landing


@pytest.fixture(scope="module")
def model(spark):
    f = golden.frames(spark)
    events = silver.fact_events(f["raw_events"])
    return {
        "users": silver.dim_users(f["raw_users"]),
        "videos": silver.dim_videos(f["raw_videos"]),
        "devices": silver.dim_devices(f["raw_devices"]),
        "events": events,
        "sessions": sessions.fact_sessions(events),
    }


def test_fact_sessions(model):
    got = {
        r["session_id"]: (r["total_watch_time"], r["has_heart_reaction"], r["first_video_id"], r["session_rank"])
        for r in model["sessions"].collect()
    }
    assert got == {
        "s1a": (30.0, False, "v1", 1),
        "s1b": (0.0, True, "v1", 2),
        "s2a": (10.0, False, "v1", 1),
        "s2b": (9.5, False, "v1", 2),
        "s3a": (45.0, False, None, 1),
        "s3b": (None, False, "v3", 2),
        "s4a": (0.0, False, "v4", 1),
        "s5a": (1.0, False, "v2", 1),
        "s5b": (60.0, False, "v2", 2),
    }


def test_signup_dates(model):
    got = {r["user_id"]: r["signup_date"] for r in model["users"].collect()}
    feb1 = dt.date(2024, 2, 1)
    assert got == {"u1": feb1, "u2": feb1, "u3": None, "u4": None, "u5": None, "u6": dt.date(2024, 2, 29)}


def test_last_watched(spark):
    scanned = landing.scan_events_tolerant(golden.lines(spark))
    got = dict(last_watched.last_watched(last_watched.engagement_events(scanned)).collect())
    # u5: 'not-a-time' sorts above every ISO date as text.
    assert got == {"u1": "v1", "u2": "v1", "u3": "v3", "u4": "v1", "u5": "v2"}


def test_key_audits(model):
    tables = {
        "dim_users": model["users"], "dim_videos": model["videos"], "dim_devices": model["devices"],
        "fact_events": model["events"], "fact_sessions": model["sessions"],
    }
    pk = {r["table_name"]: r for r in keys.audit_primary_keys(tables).collect()}
    assert (pk["dim_devices"]["duplicate_keys"], pk["dim_devices"]["null_keys"]) == (1, 1)
    assert pk["fact_events"]["duplicate_keys"] == 1
    assert pk["dim_users"]["duplicate_keys"] == 0
    fk = {(r["child_table"], r["child_column"]): r for r in keys.audit_foreign_keys(tables).collect()}
    assert fk[("fact_events", "video_id")]["orphan_rows"] == 1
    assert sum(r["orphan_rows"] for r in fk.values()) == 1
    for r in pk.values():
        assert r["null_keys"] + r["rows_in_duplicates"] <= r["total_rows"]
