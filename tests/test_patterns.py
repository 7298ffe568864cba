"""Cohorts, peak load and related videos against plain Python over the same typed events."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from oracle import data_dir
from test_session_models import same
from viewlytics import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    folder = data_dir(request.param)
    return folder, jobs.fact_events(spark, folder).collect()


def test_retention_cohorts(spark, case):
    days = defaultdict(set)
    for e in case[1]:
        if e.user_id is not None and e.event_timestamp is not None:
            days[e.user_id].add(e.event_timestamp.date())
    size = Counter(min(d) for d in days.values())
    active = Counter((min(own), (d - min(own)).days) for own in days.values() for d in own)
    same(jobs.retention_cohorts(spark, case[0]), [
        (c, n, size[c], a, 100.0 * a / size[c]) for (c, n), a in active.items()])


def test_peak_concurrent_sessions(spark, case):
    times = defaultdict(list)
    for e in case[1]:
        if e.session_id is not None and e.event_timestamp is not None:
            times[e.session_id].append(e.event_timestamp)
    spans = [(min(t), max(t)) for t in times.values()]
    midnight = {dt.datetime.combine(a.date() + dt.timedelta(n), dt.time()) for a, b in spans
                for n in range(1, (b.date() - a.date()).days + 1)}
    best = {}
    for at in sorted({a for a, _ in spans} | midnight):
        count = sum(a <= at <= b for a, b in spans)
        if count > best.get(at.date(), (0,))[0]:
            best[at.date()] = count, at
    same(jobs.peak_concurrent_sessions(spark, case[0]), [(d, *b) for d, b in best.items()])


def test_videos_watched_together(spark, case):
    sessions = defaultdict(set)
    for e in case[1]:
        if e.event_name == "watch_time" and e.session_id is not None and e.video_id is not None:
            sessions[e.session_id].add(e.video_id)
    total = Counter(v for own in sessions.values() for v in own)
    shared = Counter(p for own in sessions.values() for p in combinations(sorted(own), 2))
    related = defaultdict(list)
    for (a, b), n in shared.items():
        for x, y in ((a, b), (b, a)):
            related[x].append((-n / (total[a] + total[b] - n), -n, y))
    same(jobs.videos_watched_together(spark, case[0]), [
        (v, i, y, -n, -s) for v, own in related.items() for i, (s, n, y) in enumerate(sorted(own)[:10], 1)])
