"""A small hand-written catalog and log pinning the awkward cases.

The rows are made up for the test: case sensitivity of the play filter and of
matching, null keys, repeated match keys, sub-second times, a time that must
not round into the next year, ISO week 1 in December and a Sunday.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playlake.operators import dimensions as dims
from playlake.operators import facts, ordering, plays
from playlake.plans import reports
from playlake.schemas import LOG_EVENT, SONG_RECORD

CATALOG = [
    # song_id, title, artist_id, artist_name, artist_location, year, duration
    ("SO1", "Alpha", "AR1", "Ann", "Oslo", 2001, 200.5),
    ("SO2", "Beta", "AR1", "Ann", "Oslo", 0, 180.0),
    ("SO3", "Gamma", "AR2", "Bo", None, 1999, 240.25),
    ("SO4", "Gamma", "AR2", "Bo", "", 2005, 250.0),
    ("SO5", "Alpha", "AR3", "Cé", "Lima", 2001, 90.0),
]

LOG = [
    # event_id, page, userId, lastName, level, sessionId, artist, song, ts
    (1, "NextSong", "2", "Lee", "free", 1, "Ann", "Alpha", 1735430400000),
    (2, "NextSong", "2", "Lee", "paid", 2, "Ann", "Beta", 1735516800250),
    (3, "NextSong", "10", "Ito", "free", 3, "Bo", "Gamma", 1735516800750),
    (4, "NextSong", "10", "Ito", "free", 3, "ANN", "Alpha", 1735689599999),
    (5, "NextSong", "10", "Ito", "free", 3, None, None, 1735689600000),
    (6, "NextSong", "10", "Ito", "free", 3, "Cé", "Alpha", 1735689603500),
    (7, "Home", "", None, "free", 4, None, None, 1735689604000),
    (8, "nextsong", "7", "Roy", "paid", 5, "Ann", "Alpha", 1735689605000),
    (9, None, "7", "Roy", "paid", 5, "Ann", "Alpha", 1735689606000),
]


@pytest.fixture
def catalog(spark):
    rows = [
        {"song_id": s, "title": t, "artist_id": a, "artist_name": n, "artist_location": loc, "year": y,
         "duration": d, "num_songs": 1}
        for s, t, a, n, loc, y, d in CATALOG
    ]
    return spark.createDataFrame(
        [tuple(r.get(f.name) for f in SONG_RECORD.fields) for r in rows], SONG_RECORD
    )


@pytest.fixture
def events(spark):
    rows = []
    for e, page, uid, last, level, sess, artist, song, ts in LOG:
        r = {"event_id": e, "page": page, "userId": uid, "lastName": last, "level": level, "sessionId": sess,
             "artist": artist, "song": song, "ts": ts, "itemInSession": e, "status": 200}
        rows.append(tuple(r.get(f.name) for f in LOG_EVENT.fields))
    return spark.createDataFrame(rows, LOG_EVENT)


def test_play_filter_is_exact(events):
    assert sorted(r.event_id for r in plays.filter_plays(events).collect()) == [1, 2, 3, 4, 5, 6]


def test_time_dimension(events):
    got = [tuple(r) for r in ordering.sort_time(dims.dim_time(plays.filter_plays(events))).collect()]
    assert got == [
        ("2024-12-29 00:00:00", 0, 29, 52, 12, 2024, 1),
        ("2024-12-30 00:00:00", 0, 30, 1, 12, 2024, 2),
        ("2024-12-31 23:59:59", 23, 31, 1, 12, 2024, 3),
        ("2025-01-01 00:00:00", 0, 1, 1, 1, 2025, 4),
        ("2025-01-01 00:00:03", 0, 1, 1, 1, 2025, 4),
    ]


def test_time_dimension_ignores_session_time_zone(spark, events):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(r.start_time for r in dims.dim_time(plays.filter_plays(events)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[2] == "2024-12-31 23:59:59"


def test_fact_rows(events, catalog):
    fact = facts.fact_songplays(plays.filter_plays(events), catalog)
    got = sorted((r.user_id, r.level, r.song_id) for r in fact.collect())
    assert got == [("10", "free", "SO3"), ("10", "free", "SO4"), ("10", "free", "SO5"),
                   ("2", "free", "SO1"), ("2", "paid", "SO2")]
    times = {r.song_id: r.start_time for r in fact.collect()}
    assert times["SO2"] == dt.datetime(2024, 12, 30, 0, 0, 0, 250000)


def test_per_record_report_repeats_and_drops(events, catalog):
    p = plays.filter_plays(events)
    fact = facts.fact_songplays(p, catalog)
    rows = reports.listening_report(
        dims.dim_songs(catalog), dims.dim_artists(catalog), dims.dim_users(p), dims.dim_time(p), fact
    ).collect()
    # Only the whole-second play of user 2 survives, repeated by 2 users rows x 2 artist rows.
    assert len(rows) == 4 and {r.song_id for r in rows} == {"SO1"}
    assert len({r.songplay_id for r in rows}) == 1


def test_keyed_report_once_per_fact_row(events, catalog):
    p = plays.filter_plays(events)
    fact = facts.fact_songplays(p, catalog)
    rows = reports.listening_report_keyed(
        dims.dim_songs(catalog), dims.dim_artists_keyed(catalog), dims.dim_users_keyed(p), dims.dim_time(p), fact
    ).collect()
    assert sorted(r.song_id for r in rows) == ["SO1", "SO2", "SO3", "SO4", "SO5"]
    assert len({r.songplay_id for r in rows}) == 5
    lee = {r.last_name for r in rows if r.user_id == "2"}
    assert lee == {"Lee"}


def test_keyed_dimensions(events, catalog):
    p = plays.filter_plays(events)
    users = {r.user_id: r.level for r in dims.dim_users_keyed(p).collect()}
    assert users == {"2": "paid", "10": "free"}
    assert dims.dim_users(p).count() == 3
    artists = {r.artist_id: r.location for r in dims.dim_artists_keyed(catalog).collect()}
    assert artists == {"AR1": "Oslo", "AR2": None, "AR3": "Lima"}


def test_unmatched_and_ambiguous(events, catalog):
    p = plays.filter_plays(events)
    assert sorted(r.event_id for r in plays.unmatched_plays(p, catalog).collect()) == [4, 5]
    amb = [tuple(r) for r in plays.ambiguous_play_matches(p, catalog).collect()]
    assert amb == [("Bo", "Gamma", 2, 2, 1)]


def test_null_ts_keeps_fact_row_and_gives_no_time_row(spark, events, catalog):
    nulled = events.withColumn("ts", F.when(F.col("event_id") == 1, None).otherwise(F.col("ts")))
    p = plays.filter_plays(nulled)
    fact = facts.fact_songplays(p, catalog)
    assert fact.where(F.col("start_time").isNull()).count() == 1
    assert dims.dim_time(p).count() == 4


def test_repeated_play_gives_two_fact_rows(events, catalog):
    doubled = events.unionByName(events.where(F.col("event_id") == 1))
    fact = facts.fact_songplays(plays.filter_plays(doubled), catalog)
    so1 = fact.where(F.col("song_id") == "SO1").collect()
    assert len(so1) == 2 and so1[0].songplay_id != so1[1].songplay_id


def test_sort_orders(spark, events, catalog):
    p = plays.filter_plays(events)
    fact = facts.fact_songplays(p, catalog)
    assert [r.user_id for r in ordering.sort_songplays(fact).collect()] == ["10", "10", "10", "2", "2"]
    assert [r.song_id for r in ordering.sort_songs(dims.dim_songs(catalog)).collect()] == [
        "SO1", "SO2", "SO3", "SO4", "SO5"]
    assert [r.artist_id for r in ordering.sort_artists(dims.dim_artists(catalog)).collect()] == [
        "AR3", "AR2", "AR2", "AR1", "AR1"]
    assert [r.last_name for r in ordering.sort_users(dims.dim_users(p)).collect()] == ["Ito", "Lee", "Lee"]
