"""Spark-native analytics for video-streaming engagement data.

Landing files (CSV exports and JSON-lines event logs) are loaded into
all-string bronze tables, typed into a silver star schema (users, videos,
devices, events, sessions) and summarised into gold KPIs: first-session
conversion, second-session genre retention and device drop-off. A separate
job keeps each user's last watched video and delivers it to an HTTP endpoint.

Every operator is a function from DataFrames to DataFrames built on the
DataFrame API, so Catalyst plans and Spark distributes all of the work.
"""

__version__ = "0.1.0"
