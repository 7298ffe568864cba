"""Inputs that the sample tables do not hold: odd numbers, times, lines, small groups and failures."""

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from viewlytics.functions import columns
from viewlytics.operators import anomalies, delivery, engagement, sessions
from viewlytics.plans import warehouse
from viewlytics.sources import landing
from viewlytics.sources.tables import TableStore
from viewlytics.streaming import landing_stream


def lines(spark, texts):
    return spark.createDataFrame([("f", i, t) for i, t in enumerate(texts, 1)], landing_stream.LINES_SCHEMA)


def test_numbers_keep_their_text(spark):
    values = ["12.50", "1e3", "-0.0", "0", "1E-7", "12345678901234567890.10"]
    texts = [f'{{"user_id": "a 1, \\" 2", "value": {v}, "extra": [1, {{"n": 2.0}}]}}' for v in values]
    rows = landing.load_events_json(lines(spark, texts)).collect()
    assert [r.value for r in rows] == values and {r.user_id for r in rows} == {'a 1, " 2'}


def test_only_single_standard_objects_pass(spark):
    # Deliberately damaged lines, made up for the test.
    bad = ['{"value": NaN}', '{"user_id":"a"}],[{"b":1}', '{"a":1},{"b":2}', '{"a":1} x', "[1]", "3", '{"a":01}',
           '{"a":1', "{'a':1}", '{"user_id":"a"},{"timestamp":"end"}']
    assert landing.rejected_lines(lines(spark, bad)).count() == len(bad)
    assert landing.load_events_json(lines(spark, ["{}", ' {"value": null} '])).count() == 2


def test_one_parse_per_line(spark):
    plan = landing.load_events_json(lines(spark, ["{}"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_times_with_missing_parts(spark):
    texts = ["2024-03-05", "2024-03-05T10:31", "2024-03-05 10:31+02:00", "2024-03-05T10:31:22.1234567891234Z", "10:31"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] for r in df.select(F.unix_micros(columns.safe_timestamp("t"))).collect()]
    start = int(dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc).timestamp())
    assert found == [start * 10**6, (start + 37860) * 10**6, (start + 30660) * 10**6, (start + 37882) * 10**6 + 123456, None]


@pytest.mark.parametrize("text", ["12d", "3f", "1.5D", "x"])
def test_text_that_is_no_number_fails(spark, text):
    with pytest.raises(PySparkException):
        spark.createDataFrame([(text,)], "t string").select(columns.strict_double("t")).collect()


def test_payload_with_line_separator(spark):
    user = "u \u0085'\"\\1"
    df = spark.createDataFrame([(user, "v")], "u string, v string")
    assert json.loads(df.select(columns.last_watched_payload("u", "v")).first()[0]) == {
        "user_id": user, "last_watched_video_id": "v"}


def test_failed_load_keeps_old_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    users = spark.createDataFrame([("u", None, None, None, None, None)], landing.RAW_USERS)
    videos = spark.createDataFrame([("v", "t", "g", "10", None)], landing.RAW_VIDEOS)
    devices = spark.createDataFrame([("tv", "roku", None, None)], landing.RAW_DEVICES)
    log = lines(spark, ['{"user_id": "u"}'])
    warehouse.load_bronze(spark, store, users, videos, devices, log)
    broken = videos.withColumn("title", F.raise_error(F.lit("unreadable")).cast("string"))
    with pytest.raises(PySparkException):
        warehouse.load_bronze(spark, store, users, broken, devices, log)
    assert [store.read("bronze", t).count() for t in ("raw_users", "raw_videos", "raw_devices", "raw_events")] == [1] * 4


def test_small_extreme_pairs_are_anomalies(spark):
    rows = [("os", "1", 29, 29, 100.0), ("os", "2", 10000, 500, 5.0), ("os", "3", 1, 1, 100.0), ("os", "4", 9000, 450, 5.0)]
    kpi = spark.createDataFrame(rows, "device_os string, app_version string, total_sessions long, "
                                      "drop_off_sessions long, drop_off_rate_pct double")
    assert [r.app_version for r in anomalies.drop_off_anomalies(kpi).collect() if r.is_anomaly] == ["1"]


def test_approximate_counts_of_small_groups(spark):
    sizes = spark.range(1, 2001).select((F.col("id") % 40 + 1).alias("n"), F.col("id").cast("string").alias("video_id"))
    events = sizes.withColumn("k", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).select(
        "video_id", "n", F.concat_ws("-", "video_id", "k").alias("user_id"), F.lit("watch_time").alias("event_name"))
    found = engagement.distinct_viewers_per_video_approx(events).join(sizes, "video_id")
    assert found.where("abs(viewers_estimate - n) > 0.05 * n").count() == 0


def test_sessions_across_a_clock_change(spark):
    start = dt.datetime(2024, 11, 3, 5, 50, tzinfo=dt.timezone.utc)
    rows = [("u", start + dt.timedelta(minutes=m)) for m in (0, 5, 60, 65, 70)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        events = spark.createDataFrame(rows, "user_id string, event_timestamp timestamp")
        assert sorted(r.event_count for r in sessions.sessionize_events(events).collect()) == [2, 3]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_streamed_sessions_join_late_events(spark, tmp_path):
    def event(minute):
        return json.dumps({"user_id": "u", "timestamp": f"2024-03-05T10:{minute:02d}:00Z", "session_id": "s"})

    for day, minutes in enumerate([(0, 50), (25,), (5, 59)]):
        lines(spark, [event(m) for m in minutes]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(landing_stream.LINES_SCHEMA).parquet(f"{tmp_path}/in")
        landing_stream.sessionize_stream(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
        found = landing_stream.sessions_current(spark, f"{tmp_path}/out").collect()
        assert sorted(r.event_count for r in found) == [[1, 1], [3], [5]][day]


def test_http_delivery(monkeypatch):
    sent = []

    class Answer:
        status = 204

        def __enter__(self):
            return self

        def __exit__(self, *_):
            return False

    monkeypatch.setattr("urllib.request.urlopen", lambda request, timeout: sent.append((request, timeout)) or Answer())
    delivery.http_transport("http://example.org/x", '{"a": 1}', {"Authorization": "Bearer made-up"}, 5.0)
    request, timeout = sent[0]
    assert (request.data, request.get_method(), timeout) == (b'{"a": 1}', "POST", 5.0)
    assert request.get_header("Authorization") == "Bearer made-up"
    Answer.status = 500
    with pytest.raises(RuntimeError):
        delivery.http_transport("http://example.org/x", "{}", {}, 5.0)
