"""Edge cases of parsing, ordering, delivery and streaming state."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import golden
from viewlytics.functions import columns as C
from viewlytics.operators import delivery, last_watched, sessions, silver
from viewlytics.schemas import RAW_EVENTS, RAW_VIDEOS
from viewlytics.sources import landing


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_day_first_dates(spark):
    got = one_col(spark, ["  01/02/2024 ", "01/02/24", "01/02/2024 x", "29/02/2023", "5/3/2023", None],
                  C.parse_day_first_date)
    assert got == [dt.date(2024, 2, 1), None, None, None, dt.date(2023, 3, 5), None]


def test_timestamps(spark):
    got = one_col(spark, ["2024-03-01T10:00:00+02:00", "2024", "2024-03", "12:30:00", "junk",
                          "1709253345102", "2024-03-01 10:00:00", "2024-02-30T00:00:00Z"], C.safe_timestamp)
    assert got[0] == dt.datetime(2024, 3, 1, 8, 0)
    assert got[1:6] == [None] * 5
    assert got[6] == dt.datetime(2024, 3, 1, 10, 0)
    assert got[7] is None


@pytest.mark.parametrize("bad", ["12.5", "", "abc"])
def test_bad_duration_fails_the_job(spark, bad):
    df = silver.dim_videos(spark.createDataFrame([("v1", "t", "g", bad, None)], RAW_VIDEOS))
    with pytest.raises(Exception):
        df.write.format("noop").mode("overwrite").save()


@pytest.mark.parametrize("bad", ["abc", ""])
def test_bad_value_fails_the_job(spark, bad):
    row = golden.event_row("s", "u", "2024-03-01T00:00:00Z", "watch_time", "v", bad, None, None)
    df = silver.fact_events(spark.createDataFrame([row], RAW_EVENTS))
    with pytest.raises(Exception):
        df.write.format("noop").mode("overwrite").save()


def test_drop_off_uses_double_arithmetic(spark):
    df = spark.createDataFrame([(35, 0.35)], "d long, w double")
    assert df.select(C.is_drop_off("w", C.drop_off_threshold("d"))).collect()[0][0] is True


def test_nan_watch_time_never_converts(spark):
    df = spark.createDataFrame([(float("nan"),), (30.0,), (None,)], "w double")
    assert [r[0] for r in df.select(C.reached_watch_time("w")).collect()] == [False, True, False]


def test_elapsed_hours_truncates(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 1, 10, 30), dt.datetime(2024, 3, 4, 11, 29, 59)),
         (dt.datetime(2024, 3, 1, 10, 30), dt.datetime(2024, 3, 4, 11, 30))], "a timestamp, b timestamp")
    assert [r[0] for r in df.select(C.elapsed_hours("a", "b")).collect()] == [72, 73]


def test_csv_quoting_and_ragged_rows(spark):
    folder = tempfile.mkdtemp()
    good = os.path.join(folder, "good.csv")
    with open(good, "w", encoding="utf-8") as f:
        f.write('device,os,model,os_version\nphone,"",,"a,""b"""\n tv ,ios,m1,1\n')
    rows = landing.read_devices_csv(spark, good).collect()
    assert tuple(rows[0]) == ("phone", "", None, 'a,"b"')
    assert tuple(rows[1]) == (" tv ", "ios", "m1", "1")
    for bad_text in ("device,os,model,os_version\nphone,ios,m\n", "device,os,model,os_version\na,b,c,d,e\n"):
        bad = os.path.join(tempfile.mkdtemp(), "bad.csv")
        with open(bad, "w", encoding="utf-8") as f:
            f.write(bad_text)
        with pytest.raises(Exception):
            landing.read_devices_csv(spark, bad).write.format("noop").mode("overwrite").save()


def lines_df(spark, texts):
    return spark.createDataFrame([("f", i, t) for i, t in enumerate(texts, 1)], "file_name string, line_no bigint, line string")


def test_line_classification(spark):
    # Made-up damaged landing lines.
    texts = ["", "   ", "{bad", "42", "null", "[{}]", "{'a': 1}", '{"a": 1} x', '{"a":1}{"b":2}',
             '{"user_id": "u1", "value": 12.5}', '  {"user_id": "\\u00e9"}  ']
    df = lines_df(spark, texts)
    kinds = [r["kind"] for r in landing.classify_lines(df).orderBy("line_no").collect()]
    assert kinds == ["blank", "blank"] + ["rejected"] * 7 + ["object", "object"]
    events = landing.load_events_json(df).collect()
    assert events[0]["value"] == "12.5" and events[1]["user_id"] == "é"
    snippets = [r["snippet"] for r in landing.malformed_event_lines(df).orderBy("line_no").collect()]
    assert snippets[0] == "{bad..." and len(snippets) == 7


def test_missing_log_gives_no_rows(spark):
    lines = landing.read_landing_lines(spark, os.path.join(tempfile.mkdtemp(), "nothing-here"))
    assert lines.count() == 0


def test_landing_files_keep_line_numbers(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "a.jsonl"), "w") as f:
        f.write("".join(f'{{"n": {i}}}\n' for i in range(1, 2001)))
    got = landing.read_landing_lines(spark, folder).collect()
    assert sorted((r["line_no"], r["line"]) for r in got) == [(i, f'{{"n": {i}}}') for i in range(1, 2001)]


def test_last_watched_tie_goes_to_earliest_line(spark):
    rows = [("b", 1, '{"user_id":"u","video_id":"late","timestamp":"T","event_name":"like"}'),
            ("a", 9, '{"user_id":"u","video_id":"early","timestamp":"T","event_name":"like"}'),
            ("a", 10, '{"user_id":"u","video_id":"later","timestamp":"T","event_name":"like"}')]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = last_watched.last_watched(last_watched.engagement_events(landing.scan_events_tolerant(df))).collect()
    assert [tuple(r) for r in got] == [("u", "early")]


def test_file_name_prefix_orders_first(spark):
    rows = [("ab", 1, '{"user_id":"u","video_id":"second","timestamp":"T","event_name":"like"}'),
            ("a", 5, '{"user_id":"u","video_id":"first","timestamp":"T","event_name":"like"}')]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = last_watched.last_watched(last_watched.engagement_events(landing.scan_events_tolerant(df))).collect()
    assert got[0]["last_watched_video_id"] == "first"


def test_first_touch_and_rank_ties(spark):
    ev = [golden.event_row("s1", "u", "2024-03-01T00:00:00Z", "like", "v2", None, "b", "1"),
          golden.event_row("s1", "u", "2024-03-01T00:00:00Z", "like", "v1", None, "z", "9"),
          golden.event_row("s0", "u", "2024-03-01T00:00:00Z", "like", "v3", None, "a", "1"),
          golden.event_row(None, "u", "2024-02-01T00:00:00Z", "like", "v3", None, "a", "1"),
          golden.event_row("s1", "w", "2024-03-02T00:00:00Z", "like", "v7", None, "c", "1")]
    fs = sessions.fact_sessions(silver.fact_events(spark.createDataFrame(ev, RAW_EVENTS)))
    got = {(r["session_id"], r["user_id"]): (r["first_video_id"], r["first_device_os"], r["session_rank"])
           for r in fs.collect()}
    assert got == {("s0", "u"): ("v3", "a", 1), ("s1", "u"): ("v1", "z", 2), ("s1", "w"): ("v1", "z", 1)}


def test_delivery_records_failures(spark):
    latest = spark.createDataFrame([("u1", "v1"), ("u2", "v2"), ("u3", "v3")], "user_id string, last_watched_video_id string")
    payloads = last_watched.last_watched_payload(latest)

    def flaky(url, body, headers, timeout):
        # A made-up endpoint that rejects one user.
        if '"u2"' in body:
            raise ConnectionError("refused")

    outcomes = delivery.post_last_watched(payloads, "http://example.invalid/x", "t", transport=flaky)
    summary = delivery.sync_summary(outcomes).collect()[0]
    assert tuple(summary) == (3, 2, 1)


def test_payload_format(spark):
    df = spark.createDataFrame([('u"1', "v\\é"), ("u2", "v2")], "user_id string, last_watched_video_id string")
    got = dict(last_watched.last_watched_payload(df).collect())
    assert got["u2"] == '{"user_id": "u2", "last_watched_video_id": "v2"}'
    assert got['u"1'] == '{"user_id": "u\\"1", "last_watched_video_id": "v\\\\\\u00e9"}'
