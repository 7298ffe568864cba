"""Landing-log loaders, late lines and sessionized conversion against DuckDB."""

import pytest

from oracle import assert_same, data_dir, duck
from viewlytics import jobs
from viewlytics.operators import quality
from viewlytics.sources import landing

CASES = [
    ("load_events_json", landing.LOAD_EVENTS_JSON_SQL),
    ("late_event_lines", quality.LATE_EVENT_LINES_SQL),
    ("conversion_on_sessionized_events", quality.CONVERSION_ON_SESSIONIZED_EVENTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, sql):
    folder = data_dir(sf)
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), sql)
