"""Approximate queries, balanced numbering, the warehouse and the model."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import golden
from oracle import data_dir
from viewlytics import jobs
from viewlytics.operators import ordering, propensity, sessions, silver
from viewlytics.plans import warehouse
from viewlytics.session import new_work_dir
from viewlytics.sources.tables import TableStore


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, sf):
    d = data_dir(sf)
    exact = {r["day"]: r["active_users"] for r in jobs.daily_active_users(spark, d).collect()}
    approx = jobs.daily_active_users_approx(spark, d).collect()
    assert {r["day"] for r in approx} == set(exact)
    for r in approx:
        assert abs(r["active_users_estimate"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]
    exact_v = {r["video_id"]: r["distinct_viewers"] for r in jobs.video_watch_stats(spark, d).collect()}
    approx_v = jobs.distinct_viewers_per_video_approx(spark, d).collect()
    assert {r["video_id"] for r in approx_v} == set(exact_v)
    for r in approx_v:
        assert abs(r["viewers_estimate"] - exact_v[r["video_id"]]) <= 0.05 * exact_v[r["video_id"]]


def test_percentiles_are_observed_durations_with_small_rank_error(spark):
    d = data_dir("sf0.01")
    fs = jobs.fact_sessions(spark, d).where("session_start_time IS NOT NULL AND session_end_time IS NOT NULL")
    durations = sorted(
        (r[0] - r[1]).total_seconds() for r in fs.select("session_end_time", "session_start_time").collect()
    )
    got = jobs.session_duration_percentiles(spark, d).collect()[0]
    n = len(durations)
    assert got["p50"] <= got["p90"] <= got["p99"]
    for q, v in zip((0.5, 0.9, 0.99), (got["p50"], got["p90"], got["p99"])):
        assert v in durations
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(durations) if x == v]
        assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_balanced_numbering_equals_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["hot"] * 6 + ["a", "b", None]), rnd.randint(0, 500), rnd.randint(0, 3)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, t int, s int")
    order = [F.col("t").asc_nulls_first(), F.col("s")]
    mine = ordering.number_within(df.withColumn("id", F.monotonically_increasing_id()), "k",
                                  order + [F.col("id")], F.floor(F.col("t") / 50), "n")
    ref = df.withColumn("id", F.monotonically_increasing_id()).withColumn(
        "n", F.row_number().over(Window.partitionBy("k").orderBy(*order, "id")))
    assert sorted(map(tuple, mine.select("k", "t", "s", "n").collect()), key=str) == sorted(
        map(tuple, ref.select("k", "t", "s", "n").collect()), key=str)


def test_sessionize_matches_brute_force(spark):
    d = data_dir("odd")
    events = jobs.fact_events(spark, d).where("user_id IS NOT NULL AND event_timestamp IS NOT NULL")
    per_user = {}
    for u, t in events.select("user_id", "event_timestamp").collect():
        per_user.setdefault(u, []).append(t)
    expected = set()
    for u, times in per_user.items():
        times.sort()
        n, start, prev, count = 0, None, None, 0
        for t in times:
            if prev is None or (t - prev).total_seconds() > 1800:
                if prev is not None:
                    expected.add((u, n, start, prev, count))
                n, start, count = n + 1, t, 0
            prev, count = t, count + 1
        expected.add((u, n, start, prev, count))
    got = {tuple(r) for r in jobs.sessionize_events(spark, d).collect()}
    assert got == expected


def test_refresh_twice_gives_same_counts(spark):
    store = TableStore(spark, new_work_dir(spark, "wh-test"))
    f = golden.frames(spark)
    lines = golden.lines(spark)
    first = sorted(map(tuple, warehouse.refresh_warehouse(spark, store, f["raw_users"], f["raw_videos"], f["raw_devices"], lines).collect()))
    second = sorted(map(tuple, warehouse.refresh_warehouse(spark, store, f["raw_users"], f["raw_videos"], f["raw_devices"], lines).collect()))
    assert first == second and len(first) == 12
    assert dict(((l, t), n) for l, t, n in first)[("silver", "fact_sessions")] == 9


def test_failed_replacement_keeps_old_table(spark):
    store = TableStore(spark, new_work_dir(spark, "wh-fail"))
    videos = golden.frames(spark)["raw_videos"]
    store.replace(silver.dim_videos(videos), "silver", "dim_videos")
    bad = spark.createDataFrame([("v9", "t", "g", "12.5", None)], videos.schema)
    with pytest.raises(Exception):
        store.replace(silver.dim_videos(bad), "silver", "dim_videos")
    assert store.read("silver", "dim_videos").count() == 4


def test_propensity_learns_a_planted_signal(spark):
    # Made-up users: long first sessions return, short ones do not.
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        returned = rnd.random() < 0.5
        watch = rnd.uniform(200, 400) if returned else rnd.uniform(0, 150)
        rows.append((f"u{i}", watch, float(returned)))
    base = spark.createDataFrame(rows, "user_id string, watch_seconds double, returned double")
    zero = [c for c in propensity.NUMERIC_FEATURES if c != "watch_seconds"]
    feats = base.select("user_id", "watch_seconds", *[F.lit(0.0).alias(c) for c in zero],
                        F.lit("ios").alias("device_os"), F.lit("free").alias("subscription_tier"),
                        F.lit("18-24").alias("age_group"), "returned")
    scored = propensity.retention_propensity_model(feats)
    test = scored.where("split = 'test'").collect()
    assert len(test) > 50
    hits = sum((r["propensity"] >= 0.5) == r["returned"] for r in test)
    assert hits / len(test) > 0.9
    assert scored.count() == 600


def test_reset_then_append(spark):
    store = TableStore(spark, new_work_dir(spark, "wh-append"))
    warehouse.create_bronze_tables(store)
    assert store.read("bronze", "raw_users").count() == 0
    users = golden.frames(spark)["raw_users"]
    warehouse.append_table(store, users, "bronze", "raw_users")
    warehouse.append_table(store, users, "bronze", "raw_users")
    assert store.read("bronze", "raw_users").count() == 12
    warehouse.create_bronze_tables(store)
    assert store.read("bronze", "raw_users").count() == 0


def test_sessionize_agrees_with_session_window(spark):
    d = data_dir("sf0.01")
    events = jobs.fact_events(spark, d).where("user_id IS NOT NULL AND event_timestamp IS NOT NULL")
    windowed = events.groupBy("user_id", F.session_window("event_timestamp", "30 minutes 1 microsecond")).agg(
        F.min("event_timestamp").alias("start"), F.max("event_timestamp").alias("end"), F.count(F.lit(1)).alias("n"))
    want = sorted(map(tuple, windowed.select("user_id", "start", "end", "n").collect()), key=str)
    got = sorted(map(tuple, jobs.sessionize_events(spark, d).select(
        "user_id", "session_start", "session_end", "event_count").collect()), key=str)
    assert got == want
