"""Daily runs equal a full load; erasure leaves nothing behind; changes are all or nothing."""

import json
import os
import pathlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from viewlytics import jobs
from viewlytics.operators import sessions, silver
from viewlytics.plans import daily, warehouse
from viewlytics.sources import landing
from viewlytics.sources.tables import Change, ConcurrentChangeError, TableStore


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """The sample log in seven files, with a late event that opens an old session earlier."""
    folder = tmp_path_factory.mktemp("landing")
    lines = [r.line for r in jobs.read_table(spark, data_dir("odd"), "event_lines").orderBy("file_name", "line_no").collect()]
    late = next(json.loads(t) for t in lines if '"watch_time"' in t and t.endswith("}"))
    lines.append(json.dumps(late | {"timestamp": "2024-01-01T00:00:00Z", "event_name": "session_start"}))
    size = -(-len(lines) // 7)
    files = []
    for i in range(7):
        path = folder / f"{i}.jsonl"
        path.write_text("\n".join(lines[i * size:(i + 1) * size]), encoding="utf-8")
        files.append(str(path))
    return files


def gold_rows(store):
    return {tuple(r)[:4]: tuple(r)[4:6] for r in daily.published_kpis(store).collect()}


@pytest.mark.parametrize("typed_with_files", [True, False])
def test_corrected_files_replace_what_they_gave(spark, tmp_path, landed, monkeypatch, typed_with_files):
    folder = tmp_path / "landing in=1%"
    folder.mkdir()
    files = []
    for i, path in enumerate(landed):
        files.append(str(folder / f"{i} a.jsonl"))
        pathlib.Path(files[-1]).write_bytes(pathlib.Path(path).read_bytes())
    store = TableStore(spark, str(tmp_path / "store"))
    videos = silver.dim_videos(jobs.read_table(spark, data_dir("odd"), "raw_videos"))
    daily.update_warehouse(store, files[:3], videos)
    daily.update_warehouse(store, files[3:], videos)
    if not typed_with_files:
        store.replace(store.read("silver", "fact_events"), "silver", "fact_events")
    before = gold_rows(store)
    # Made-up corrections: one file without some of its lines, one with a damaged line only, an empty one.
    lines = pathlib.Path(files[1]).read_text(encoding="utf-8").split("\n")
    pathlib.Path(files[1]).write_text("\n".join(t for t in lines if "android" not in t), encoding="utf-8")
    pathlib.Path(files[2]).write_text("{bad", encoding="utf-8")
    pathlib.Path(files[5]).write_text("", encoding="utf-8")
    os.rename(files[0], files[0] + ".gone")  # other files are not read
    snapshot = store.snapshot()

    def stop(self):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(Change, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            daily.reload_corrected_files(store, [files[1], files[2], files[5]], videos)
    assert store.snapshot() == snapshot
    told = daily.reload_corrected_files(store, [files[1], files[2], files[5]], videos).collect()
    os.rename(files[0] + ".gone", files[0])

    after = gold_rows(store)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in told} == {
        k: before.get(k, (None, None)) + after.get(k, (None, None)) for k in before | after}
    assert before != after and len(told) == len(before | after)
    fresh = TableStore(spark, str(tmp_path / "fresh"))
    daily.update_warehouse(fresh, files, videos)
    again = daily.reload_corrected_files(store, [files[1], files[2], files[5]], videos)
    assert again.where("total_before is distinct from total_after or hits_before is distinct from hits_after").isEmpty()
    for layer, name in (("bronze", "raw_events"), ("bronze", "raw_events_rejected"), ("bronze", "landing_files"),
                        ("silver", "fact_events"), ("silver", "fact_sessions"), ("gold", "kpi_new_user_conversion"),
                        ("gold", "kpi_retention_by_genre"), ("gold", "kpi_device_drop_off")):
        assert rows(store.read(layer, name)) == rows(fresh.read(layer, name)), name


def test_erased_users_are_in_no_file(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    names = ("raw_users", "raw_videos", "raw_devices", "raw_events")
    for name in names:
        store.replace(jobs.read_table(spark, data_dir("odd"), name), "bronze", name)
    users = [r[0] for r in store.read("bronze", "raw_events").where("user_id is not null").groupBy("user_id").count().orderBy(
        F.desc("count")).limit(3).collect()]
    # A damaged line, made up for the test, that names an erased user.
    rejected = spark.createDataFrame([("f", 1, f'{{"user_id":"{users[0]}'), ("f", 2, "{bad")], "file_name string, line_no long, line string")
    store.replace(rejected, "bronze", "raw_events_rejected")
    warehouse.build_silver(spark, store)
    warehouse.build_gold(spark, store)
    listed = spark.createDataFrame([(u,) for u in users] + [(None,)], "user_id string")
    told, left = daily.erase_users(store, listed)
    assert left == [] and len(told.collect()) == 8
    assert all(r.rows_after < r.rows_before for r in told.collect() if r.table_name in ("raw_events", "fact_events", "fact_sessions"))
    held = set()
    for file in pathlib.Path(tmp_path).rglob("*.parquet"):
        for column in pq.read_table(file).to_pydict().values():
            held.update(map(str, column))
    assert held and not any(u in text for u in users for text in held)
    kept = jobs.read_table(spark, data_dir("odd"), "raw_events").where(~F.coalesce(F.col("user_id").isin(users), F.lit(False)))
    assert rows(store.read("silver", "fact_sessions")) == rows(sessions.fact_sessions(silver.fact_events(kept)))
    again, _ = daily.erase_users(store, listed)
    assert all(r.rows_after == r.rows_before for r in again.collect())
    # Another run may not delete what this one wrote, and says so.
    assert daily.erase_users(TableStore(spark, str(tmp_path)), listed)[1]


def test_changes_of_two_writers(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    numbers = spark.range(3)
    store.replace(numbers, "bronze", "a")
    first, second = Change(store), Change(store)
    first.append(numbers, "bronze", "a")
    second.append(numbers, "bronze", "a")
    second.replace(numbers, "bronze", "b")
    assert store.row_count("bronze", "a") == 3 and not store.exists("bronze", "b")
    first.commit()
    second.commit()
    assert store.row_count("bronze", "a") == 9 and store.row_count("bronze", "b") == 3
    third, fourth = Change(store), Change(store)
    third.replace(numbers, "bronze", "a")
    fourth.append(numbers, "bronze", "a")
    fourth.commit()
    with pytest.raises(ConcurrentChangeError):
        third.commit()
    assert store.row_count("bronze", "a") == 12
