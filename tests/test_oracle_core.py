"""Silver models and KPIs against independent DuckDB SQL on the sample tables."""

import pytest

from oracle import assert_same, data_dir, duck
from viewlytics import jobs
from viewlytics.operators import sessions, silver

CASES = [
    ("dim_users", silver.DIM_USERS_SQL),
    ("dim_videos", silver.DIM_VIDEOS_SQL),
    ("dim_devices", silver.DIM_DEVICES_SQL),
    ("fact_events", silver.FACT_EVENTS_SQL),
    ("sessionize_events", sessions.SESSIONIZE_EVENTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, sql):
    folder = data_dir(sf)
    df = getattr(jobs, name)(spark, folder)
    n = assert_same(df, duck(folder), sql)
    assert n > 0
