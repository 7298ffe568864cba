"""Cleaning of event text, and sessions of cleaned events."""

from viewlytics.operators import quality
from viewlytics.schemas import RAW_EVENTS


def _event(**values):
    return tuple((dict.fromkeys(RAW_EVENTS.fieldNames()) | values).values())


def test_only_outer_space_is_trimmed(spark):
    texts = {" \t a b\r\n ": "a b", " \n": None, "": None, None: None, "a \u0085": "a \u0085"}
    rows = spark.createDataFrame([_event(user_id=t, ip=str(i)) for i, t in enumerate(texts)], RAW_EVENTS)
    found = {r.ip: r.user_id for r in quality.clean_and_deduplicate(rows).collect()}
    assert found == {str(i): t for i, t in enumerate(texts.values())}


def test_conversion_cleans_the_events_once(spark):
    watched = {"event_name": "watch_time", "user_id": "u"}
    events = spark.createDataFrame([
        _event(**watched, value="20", timestamp="2024-03-01T00:00:00Z"),
        _event(**watched, value="20 ", timestamp="2024-03-01T00:00:00Z"),
        _event(**watched, value="9", timestamp="2024-03-01T00:30:00Z"),
        _event(**watched, value="50", timestamp="2024-03-01T01:00:01Z")], RAW_EVENTS)
    found = quality.conversion_on_sessionized_events(events)
    assert [tuple(r) for r in found.collect()] == [(1, 0, 0.0)]
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
