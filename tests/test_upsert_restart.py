"""The session-fact upsert survives a stop between staging and overwrite."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import data_dir
from viewlytics import jobs
from viewlytics.operators import sessions, silver
from viewlytics.plans import incremental
from viewlytics.session import new_work_dir
from viewlytics.sources import landing


class Stopped(Exception):
    pass


def test_stop_after_staging_then_restart(spark, monkeypatch):
    lines = jobs.read_table(spark, data_dir("odd"), "event_lines")
    files = lines.select("file_name").distinct().withColumn(
        "wave", F.ntile(3).over(Window.orderBy("file_name")))
    waved = lines.join(files, "file_name")
    upsert = incremental.SessionFactUpsert(spark, new_work_dir(spark, "upsert-restart"), buckets=8)
    upsert.run(waved.where("wave <= 1").drop("wave"))

    real_apply = incremental.SessionFactUpsert._apply

    def stop(self, run):
        raise Stopped()

    monkeypatch.setattr(incremental.SessionFactUpsert, "_apply", stop)
    try:
        upsert.run(waved.where("wave <= 2").drop("wave"))
    except Stopped:
        pass
    monkeypatch.setattr(incremental.SessionFactUpsert, "_apply", real_apply)
    upsert.run(waved.where("wave <= 2").drop("wave"))
    upsert.run(waved.drop("wave"))

    expected = sessions.fact_sessions(silver.fact_events(landing.load_events_json(lines)))
    got = sorted(tuple(map(str, r)) for r in upsert.table().collect())
    want = sorted(tuple(map(str, r)) for r in expected.collect())
    assert got == want
