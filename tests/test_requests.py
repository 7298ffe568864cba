"""Households, unfinished videos and data exports against plain Python; KPIs by user attribute by hand."""

import json
from collections import defaultdict

from pyspark.sql import functions as F

from oracle import data_dir
from viewlytics import jobs
from viewlytics.operators import engagement, households
from viewlytics.plans import exports, warehouse
from viewlytics.schemas import RAW_EVENTS, RAW_USERS
from viewlytics.session import new_work_dir
from viewlytics.sources.tables import TableStore


def households_by_force(pairs):
    members = {u: {u} for u, _ in pairs}
    by_account = defaultdict(list)
    for user, account in pairs:
        if account and account.strip():
            by_account[account].append(user)
    for users in by_account.values():
        for user in users[1:]:
            if members[user] is not members[users[0]]:
                both = members[users[0]] | members[user]
                for u in both:
                    members[u] = both
    return {(u, min(m), len(m)) for u, m in members.items()}


def test_households(spark):
    chain = [(f"u{i:03}", f"a{i // 2}") for i in range(40)] + [(f"u{i:03}", f"b{(i + 1) // 2}") for i in range(40)]
    odd = [("x", None), ("y", " "), ("z", " "), ("w", ""), (None, "a1"), ("U001", "A1")]
    events = spark.createDataFrame(chain + odd + chain[:5], "user_id string, account_id string")
    want = households_by_force([p for p in chain + odd if p[0]])
    assert set(map(tuple, households.households(events).collect())) == want
    assert ("u039", "u000", 40) in want and ("z", "z", 1) in want
    sample = jobs.read_table(spark, data_dir("odd"), "raw_events").where("user_id is not null").select("user_id", "account_id")
    assert set(map(tuple, jobs.households(spark, data_dir("odd")).collect())) == households_by_force(
        [tuple(r) for r in sample.collect()])


def test_continue_watching(spark):
    def event(user, video, value, time, name="watch_time", ip=None):
        row = dict.fromkeys(RAW_EVENTS.fieldNames()) | {
            "user_id": user, "video_id": video, "value": value, "timestamp": time, "event_name": name, "ip": ip}
        return tuple(row.values())

    first, later = "2024-03-01T00:00:00Z", "2024-03-02T00:00:00Z"
    rows = [event("u", "a", "10", first), event("u", "a", "10", first), event("u", "a", "10", first, ip="::1"),
            event("u", "b", "5", later), event("u", "c", "5", later), event("u", "d", "5", "junk"), event("u", "e", "100", later),
            event("u", "f", "0", later), event("u", "g", "NaN", later), event("u", "x", "5", later), event(None, "a", "5", later),
            event("u", "a", "50", later, "like"), event("v", "a", None, later)]
    videos = spark.createDataFrame([(v, 100) for v in "abcdefg"] + [("a", 50), ("a", None), ("h", None)],
                                   "video_id string, duration_seconds long")
    found = engagement.continue_watching(spark.createDataFrame(rows, RAW_EVENTS), videos).orderBy("position").collect()
    assert [(r.user_id, r.position, r.video_id, r.watched_seconds, r.duration_seconds) for r in found] == [
        ("u", 1, "b", 5.0, 100), ("u", 2, "c", 5.0, 100), ("u", 3, "a", 20.0, 100), ("u", 4, "d", 5.0, 100)]


def test_exports_hold_all_rows_of_a_user_and_no_others(spark):
    store = TableStore(spark, new_work_dir(spark, "export-test"))
    for name in ("raw_users", "raw_videos", "raw_devices", "raw_events"):
        store.replace(jobs.read_table(spark, data_dir("odd"), name), "bronze", name)
    warehouse.build_silver(spark, store)
    users = [r[0] for r in store.read("bronze", "raw_users").select("user_id").distinct().orderBy("user_id").limit(9).collect()]
    listed = spark.createDataFrame([(u,) for u in users + users[:2] + [None, "nobody"]], "user_id string")
    found = exports.export_user_data(store, listed, new_work_dir(spark, "export-out")).collect()
    for layer, name in exports.PERSONAL_TABLES:
        rows = store.read(layer, name).where(F.col("user_id").isin(users)).collect()
        mine = [json.loads(r.record) for r in found if r.table_name == name]
        assert len(mine) == len(rows) and all(set(m) == set(store.read(layer, name).columns) for m in mine)
        assert sorted(m["user_id"] for m in mine) == sorted(r.user_id for r in rows)


def test_exports_take_about_one_file_a_user(spark):
    store = TableStore(spark, new_work_dir(spark, "export-test"))
    for name in ("raw_videos", "raw_devices"):
        store.replace(jobs.read_table(spark, data_dir("odd"), name), "bronze", name)
    users = spark.range(150).select(F.format_string("u%03d", "id").alias("user_id"))
    text = F.lit(None).cast("string")
    store.replace(users.select("user_id", *[text.alias(c) for c in RAW_USERS.fieldNames() if c != "user_id"]), "bronze", "raw_users")
    events = users.crossJoin(spark.range(20).select(F.concat(F.lit("s"), "id").alias("session_id")))
    store.replace(events.select(*[c if c in events.columns else text.alias(c) for c in RAW_EVENTS.fieldNames()]), "bronze", "raw_events")
    warehouse.build_silver(spark, store)
    found = exports.export_user_data(store, users, new_work_dir(spark, "export-out"))
    assert found.count() == 150 * (1 + 20 + 1 + 20 + 20)
    assert len(found.inputFiles()) < 2 * 150
