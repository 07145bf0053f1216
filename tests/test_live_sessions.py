"""Sessions that are followed live equal those found in all plays at once."""

from __future__ import annotations

import datetime
from collections import defaultdict

import numpy as np

from playlake.streaming import sessions
from tests.helpers import bag

MINUTE, HOUR = 60_000, 3_600_000
START = 1_733_000_000_000
SCHEMA = "event_id long, page string, sessionId long, userId string, ts long, arrived_at timestamp"


def utc(ms):
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=ms)


def run(spark, landing, scratch):
    events = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", "1").parquet(landing)
    for query in (sessions.live_sessions_stream(events, f"{scratch}/parts", f"{scratch}/c1"), sessions.late_plays_stream(events, f"{scratch}/late", f"{scratch}/c2")):
        query.awaitTermination()
        assert query.exception() is None


def expected(rows):
    """Parts of sessions, and ids of late plays, from (event_id, page, session, user, ts, arrival in ms)."""
    once, late = {}, set()
    for event, page, session, user, ts, arrival in rows:
        if page == "NextSong" and ts is not None:
            if arrival is not None and arrival > ts + 24 * HOUR:
                late.add(event)
            else:
                once[event] = (session, user, ts)
    times = defaultdict(list)
    for session, user, ts in once.values():
        times[session, user].append(ts)
    parts = []
    for (session, user), found in times.items():
        found.sort()
        starts = [i for i, ts in enumerate(found) if i == 0 or ts - found[i - 1] > 30 * MINUTE]
        parts += [(session, user, utc(found[a]), utc(found[b - 1]), b - a) for a, b in zip(starts, [*starts[1:], len(found)], strict=True)]
    return parts, late


def test_late_plays_resent_events_and_restarts(spark, scratch):
    # Made-up plays of six days, in order of arrival: some arrive up to two days late, some twice, one from a clock far ahead.
    rng = np.random.default_rng(5)
    rows = []
    for event in range(400):
        ts = START + int(rng.integers(0, 6 * 24 * 60)) * MINUTE
        arrival = ts + (int(rng.integers(0, 48 * 60)) * MINUTE if event % 4 == 0 else 0)
        row = (event, "NextSong" if event % 20 else "Home", event % 3, ["7", "", None][event % 2 + event % 7 // 6], ts, arrival)
        rows += [row, (*row[:5], arrival)] if event % 10 == 1 else [row]
    rows += [(900, "NextSong", 1, "7", START + 10**12, START), (901, "NextSong", 1, "7", None, START), (902, "NextSong", 50, None, START, START + 24 * HOUR),
             (903, "NextSong", 50, None, START, START + 24 * HOUR + 1)]
    rows = [(904, "NextSong", 2, "8", START - 10**9, None), *sorted(rows, key=lambda r: r[5])]
    landing, step = f"{scratch}/landing", len(rows) // 6 + 1
    for i in range(0, len(rows), step):
        batch = [(*r[:5], None if r[5] is None else utc(r[5])) for r in rows[i:i + step]]
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        if i // step in (2, 5):
            run(spark, landing, scratch)
            parts, late = expected(rows[:i + step])
            assert bag(sessions.read_live_sessions(spark, f"{scratch}/parts").collect()) == bag(parts)
            assert {r.event_id for r in spark.read.parquet(f"{scratch}/late").collect()} == late
    assert late and spark.read.parquet(f"{scratch}/parts").where("is_final").count() > 10


def test_a_late_play_joins_two_parts(spark, scratch):
    times = [(1, 0), (2, 50), (3, 100), (4, 25)]
    for i, (event, minute) in enumerate(times):
        ts = START + minute * MINUTE
        row = (event, "NextSong", 1, "7", ts, utc(max(ts, START + i * HOUR)))
        spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        if i >= 2:
            run(spark, f"{scratch}/landing", scratch)
            found = sorted(r.plays for r in sessions.read_live_sessions(spark, f"{scratch}/parts").collect())
            assert found == ([1, 1, 1] if i == 2 else [1, 3])
