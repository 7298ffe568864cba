"""The KPI history equals loading the files up to each day from scratch."""

import json
from datetime import date

import pytest

from oracle import data_dir
from viewlytics.operators import history, sessions
from viewlytics.sources import landing


@pytest.mark.parametrize("name", ["landing/f.jsonl", "date=2024-13-01/f", "date=2024-03-011/f"])
def test_files_without_a_date(spark, name):
    lines = spark.createDataFrame([(name, 1, '{"session_id": "s"}')], "file_name string, line_no long, line string")
    videos = spark.createDataFrame([], "video_id string, genre string, duration_seconds long")
    assert history.landing_days(lines) == []
    assert history.kpi_history(history.landed_events(lines), [], videos).collect() == []
