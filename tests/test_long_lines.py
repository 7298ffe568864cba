"""Landing lines with very long text are read like any other."""

import json

from viewlytics.sources import landing


def test_long_text_in_a_line(spark):
    # Made up for this test: a field far longer than real ones.
    text = "x\\\" 1, " + "long " * 40_000
    lines = [("f", 1, json.dumps({"user_id": text, "value": 12.50}))]
    found = landing.load_events_json(spark.createDataFrame(lines, "file_name string, line_no long, line string")).first()
    assert (found.user_id, found.value) == (text, "12.5")
