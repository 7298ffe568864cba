"""Session models and KPIs against plain Python over the same typed events."""

import math
from collections import defaultdict

import pytest

from oracle import data_dir, rows_of_spark, _key, _norm
from viewlytics import jobs


def low(value):
    """Sort key that puts a missing value before all others."""
    return value is not None, value if value is not None else 0


class Plain:
    """Sessions of one folder, built with dictionaries."""

    def __init__(self, spark, folder):
        events = jobs.fact_events(spark, folder).collect()
        self.videos = jobs.dim_videos(spark, folder).collect()
        groups, self.by_session = defaultdict(list), defaultdict(list)
        for e in events:
            if e.session_id is not None:
                groups[e.session_id, e.user_id].append(e)
                self.by_session[e.session_id].append(e)
        self.first = {
            s: min(((e.event_timestamp, e.video_id, e.device_os, e.app_version) for e in own),
                   key=lambda t: tuple(low(v) for v in t))[1:]
            for s, own in self.by_session.items()
        }
        self.totals = {}
        for k, own in groups.items():
            times = [e.event_timestamp for e in own if e.event_timestamp is not None]
            watched = [e.value if e.event_name == "watch_time" else 0.0 for e in own]
            watched = [w for w in watched if w is not None]
            names = [e.event_name for e in own if e.event_name is not None]
            self.totals[k] = (min(times, default=None), max(times, default=None), sum(watched) if watched else None,
                              "heart" in names if names else None)
        users = defaultdict(list)
        for (s, u), (start, *_) in self.totals.items():
            users[u].append((low(start), s))
        self.rank = {(s, u): n for u, own in users.items() for n, (_, s) in enumerate(sorted(own), 1)}

    def genres(self, rank):
        """User, start and genre of every known video in the sessions of one rank."""
        known = defaultdict(set)
        for v in self.videos:
            known[v.video_id].add(v.genre)
        return {(u, self.totals[s, u][0], g) for (s, u), n in self.rank.items() if n == rank
                for e in self.by_session[s] if e.video_id is not None for g in known.get(e.video_id, ())}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    folder = data_dir(request.param)
    return folder, Plain(spark, folder)


def same(df, rows):
    assert rows_of_spark(df) == sorted((tuple(map(_norm, r)) for r in rows), key=_key)


def test_session_fact(spark, case):
    folder, plain = case
    same(jobs.session_totals(spark, folder), [(*k, *t) for k, t in plain.totals.items()])
    same(jobs.session_first_touch(spark, folder), [(s, *f) for s, f in plain.first.items()])
    same(jobs.session_ranks(spark, folder), [(*k, plain.totals[k][0], n) for k, n in plain.rank.items()])
    fact = [(*k, *t, *plain.first[k[0]], plain.rank[k]) for k, t in plain.totals.items()]
    same(jobs.fact_sessions(spark, folder), fact)
    same(jobs.nth_sessions(spark, folder), [r for r in fact if r[-1] == 2])


def test_conversion(spark, case):
    folder, plain = case
    watched = [plain.totals[k][2] for k, n in plain.rank.items() if n == 1]
    reached = sum(w is not None and not math.isnan(w) and w >= 30 for w in watched)
    same(jobs.kpi_new_user_conversion(spark, folder), [(100.0 * reached / len(watched),)])


def test_retention_by_genre(spark, case):
    folder, plain = case
    second = defaultdict(list)
    for u, start, g in plain.genres(2):
        second[u, g].append(start)
    total, kept = defaultdict(set), defaultdict(set)
    for u, start, g in plain.genres(1):
        total[g].update({u} - {None})
        hours = [int((t - start).total_seconds() // 3600) for t in second.get((u, g), []) if t and start]
        if g is not None and u is not None and any(h <= 72 for h in hours):
            kept[g].add(u)
    same(jobs.kpi_retention_by_genre(spark, folder), [
        (g, len(users), len(kept[g]), 100.0 * len(kept[g]) / len(users) if users else None) for g, users in total.items()])


def test_device_drop_off(spark, case):
    folder, plain = case
    lengths = defaultdict(list)
    for v in plain.videos:
        lengths[v.video_id].append(v.duration_seconds)
    count = defaultdict(lambda: [0, 0])
    for (s, _), (_, _, watched, _) in plain.totals.items():
        for length in lengths.get(plain.first[s][0], ()) if plain.first[s][0] is not None else ():
            for pair in {(e.device_os, e.app_version) for e in plain.by_session[s]}:
                count[pair][0] += 1
                count[pair][1] += watched is not None and length is not None and watched < length * 0.01
    same(jobs.kpi_device_drop_off(spark, folder), [(*p, n, d, 100.0 * d / n) for p, (n, d) in count.items()])
