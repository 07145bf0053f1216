"""The fact and the reports built on it, checked against brute-force DuckDB joins.

songplay_id values are open, so the checks compare everything but the id and
then check the ids separately: non-null and distinct, repeats included.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playlake import queries as q
from playlake.operators import facts, plays
from playlake.plans import reports
from playlake.sources import tables
from tests.conftest import data_dir, duck
from tests.helpers import bag, diff

FACT_SQL = """
SELECT make_timestamp(p.ts * 1000) AS start_time, p.userId AS user_id, p.level, r.song_id, r.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM listen_events p JOIN song_records r ON p.artist = r.artist_name AND p.song = r.title
WHERE p.page = 'NextSong'
"""

SCALES = ["sf0.001", "odd"]


def _ids_unique(df):
    row = df.agg(F.count("*").alias("n"), F.countDistinct("songplay_id").alias("d"),
                 F.count("songplay_id").alias("nn")).first()
    assert row.n == row.d == row.nn


@pytest.mark.parametrize("scale", SCALES)
def test_fact_rows_and_ids(spark, scale):
    fact = q.fact_songplays(spark, data_dir(scale)).cache()
    got = fact.drop("songplay_id").collect()
    want = duck(scale).execute(FACT_SQL).fetchall()
    assert bag(got) == bag(want), diff(got, want)
    _ids_unique(fact)


@pytest.mark.parametrize("scale", SCALES)
def test_assign_songplay_id_keeps_rows(spark, scale):
    df = q.assign_songplay_id(spark, data_dir(scale)).cache()
    want = duck(scale).execute(
        "SELECT p.event_id, p.ts, p.userId, p.sessionId, r.song_id, r.artist_id FROM listen_events p "
        "JOIN song_records r ON p.artist = r.artist_name AND p.song = r.title WHERE p.page = 'NextSong'"
    ).fetchall()
    assert bag(df.drop("songplay_id").collect()) == bag(want)
    _ids_unique(df)


def test_salted_match_equals_plain_match(spark):
    """Forcing every key to be hot (one row per salt bucket) must not change the result."""
    folder = data_dir("odd")
    p = plays.filter_plays(tables.listen_events(spark, folder))
    c = tables.song_records(spark, folder)
    salted = plays.match_plays_to_catalog(p, c, rows_per_salt=1)
    plain = plays.match_plays_to_catalog(p, c, rows_per_salt=10**12)
    assert bag(salted.collect()) == bag(plain.collect())
    anti_salted = plays.unmatched_plays(p, c, rows_per_salt=2)
    anti_plain = plays.unmatched_plays(p, c, rows_per_salt=10**12)
    assert bag(anti_salted.collect()) == bag(anti_plain.collect())


def test_fact_does_not_depend_on_input_partitioning(spark):
    folder = data_dir("sf0.001")
    p = plays.filter_plays(tables.listen_events(spark, folder))
    c = tables.song_records(spark, folder)
    a = facts.fact_songplays(p, c).drop("songplay_id")
    b = facts.fact_songplays(p.repartition(7), c.repartition(3)).drop("songplay_id")
    assert bag(a.collect()) == bag(b.collect())


JOIN_SQL = {
    "join_fact_users": (
        f"SELECT f.start_time, f.user_id, f.level, u.first_name, u.last_name, u.gender, u.level "
        f"FROM ({FACT_SQL}) f JOIN (SELECT DISTINCT userId AS user_id, firstName AS first_name, "
        f"lastName AS last_name, gender, level FROM listen_events WHERE page = 'NextSong') u "
        f"ON u.user_id = f.user_id"
    ),
    "join_fact_songs": (
        f"SELECT f.start_time, f.user_id, f.song_id, s.title, s.year, s.duration FROM ({FACT_SQL}) f "
        f"JOIN song_records s ON s.song_id = f.song_id"
    ),
    "join_fact_artists": (
        f"SELECT f.start_time, f.user_id, f.artist_id, a.artist_name, a.artist_location, "
        f"a.artist_latitude, a.artist_longitude FROM ({FACT_SQL}) f "
        f"JOIN song_records a ON a.artist_id = f.artist_id"
    ),
    "join_fact_time": (
        f"SELECT f.start_time, f.user_id, CAST(hour(f.start_time) AS INT), CAST(day(f.start_time) AS INT), "
        f"CAST(week(f.start_time) AS INT), CAST(month(f.start_time) AS INT), CAST(year(f.start_time) AS INT), "
        f"CAST(dayofweek(f.start_time) + 1 AS INT) FROM ({FACT_SQL}) f "
        f"WHERE epoch_ms(f.start_time) % 1000 = 0"
    ),
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(JOIN_SQL))
def test_star_joins(spark, name, scale):
    got = getattr(q, name)(spark, data_dir(scale)).drop("songplay_id").collect()
    want = duck(scale).execute(JOIN_SQL[name]).fetchall()
    assert bag(got) == bag(want), diff(got, want)


REPORT_SQL = f"""
SELECT f.user_id, f.song_id, u.last_name, f.start_time, a.artist_name AS name, s.title
FROM ({FACT_SQL}) f
JOIN (SELECT DISTINCT userId AS user_id, firstName, lastName AS last_name, gender, level
      FROM listen_events WHERE page = 'NextSong') u ON u.user_id = f.user_id
JOIN song_records s ON s.song_id = f.song_id
JOIN song_records a ON a.artist_id = f.artist_id
WHERE epoch_ms(f.start_time) % 1000 = 0
"""

KEYED_REPORT_SQL = f"""
WITH uk AS (
  SELECT userId AS user_id, lastName AS last_name FROM (
    SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST, sessionId DESC NULLS LAST,
      itemInSession DESC NULLS LAST, firstName NULLS FIRST, lastName NULLS FIRST, gender NULLS FIRST,
      level NULLS FIRST) AS rn FROM listen_events WHERE page = 'NextSong') WHERE rn = 1),
ak AS (
  SELECT artist_id, artist_name AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY song_id NULLS FIRST, artist_name NULLS FIRST,
      artist_location NULLS FIRST, artist_latitude NULLS FIRST, artist_longitude NULLS FIRST) AS rn
    FROM song_records) WHERE rn = 1),
so AS (SELECT DISTINCT song_id, title FROM song_records)
SELECT f.user_id, f.song_id, uk.last_name, f.start_time, ak.name, so.title
FROM ({FACT_SQL}) f JOIN uk ON uk.user_id = f.user_id JOIN so ON so.song_id = f.song_id
JOIN ak ON ak.artist_id = f.artist_id
WHERE f.start_time IS NOT NULL
"""


def _check_top(got, full, n):
    """`got` is a valid earliest-n cut of `full`: right size, earliest times, rows from the full join."""
    full_sorted = sorted(full, key=lambda r: r[3])
    want_n = min(n, len(full))
    assert len(got) == want_n
    assert sorted(r.start_time for r in got) == [r[3] for r in full_sorted[:want_n]]
    full_bag = bag(full)
    for r in bag([tuple(x for x in row)[1:] for row in got]):
        assert r in full_bag


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_listening_report(spark, scale):
    got = q.listening_report(spark, data_dir(scale)).collect()
    full = duck(scale).execute(REPORT_SQL).fetchall()
    _check_top(got, full, q.REPORT_ROWS)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sql_listening_report(spark, scale):
    got = q.sql_listening_report(spark, data_dir(scale)).collect()
    full = duck(scale).execute(REPORT_SQL).fetchall()
    _check_top(got, full, q.SQL_REPORT_ROWS)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_listening_report_keyed(spark, scale):
    got = q.listening_report_keyed(spark, data_dir(scale)).collect()
    full = duck(scale).execute(KEYED_REPORT_SQL).fetchall()
    _check_top(got, full, q.REPORT_ROWS)
    ids = [r.songplay_id for r in got]
    titles = [(r.songplay_id, r.title) for r in got]
    assert len(set(titles)) == len(titles) and len(ids) > 0


def test_stored_report_equals_in_memory(spark):
    folder = data_dir("sf0.001")
    stored = q.stored_listening_report(spark, folder).drop("songplay_id").collect()
    full = duck("sf0.001").execute(KEYED_REPORT_SQL).fetchall()
    _check_top([r for r in q.stored_listening_report(spark, folder).collect()], full, q.REPORT_ROWS)
    assert len(stored) == q.REPORT_ROWS


@pytest.mark.parametrize("scale", SCALES)
def test_earliest_plays(spark, scale):
    got = q.earliest_plays(spark, data_dir(scale)).collect()
    full = duck(scale).execute(FACT_SQL + " ORDER BY start_time NULLS FIRST").fetchall()
    assert len(got) == min(100, len(full))
    assert [r.start_time for r in got] == [r[0] for r in full[: len(got)]]
    full_bag = set(bag(full))
    for r in bag([tuple(x)[1:] for x in got]):
        assert r in full_bag


@pytest.mark.parametrize("n", [1, 100])
@pytest.mark.parametrize("keyed", [False, True])
def test_report_of_earliest_rows(spark, keyed, n):
    from playlake.operators import dimensions as dims
    from playlake.plans import reports

    folder = data_dir("odd")
    p = plays.filter_plays(tables.listen_events(spark, folder))
    c = tables.song_records(spark, folder)
    fact = facts.fact_songplays(p, c)
    if keyed:
        got = reports.listening_report_keyed(dims.dim_songs(c), dims.dim_artists_keyed(c), dims.dim_users_keyed(p),
                                             dims.dim_time(p), fact, n=n).collect()
        full = duck("odd").execute(KEYED_REPORT_SQL).fetchall()
    else:
        got = reports.listening_report(dims.dim_songs(c), dims.dim_artists(c), dims.dim_users(p), dims.dim_time(p),
                                       fact, n=n).collect()
        full = duck("odd").execute(REPORT_SQL).fetchall()
    _check_top(got, full, n)


def test_report_skips_plays_without_partners(spark):
    """The earliest plays lack a song, an artist or a listener; the report starts with the first complete one."""
    from playlake.plans import reports

    fact = spark.sql("""
        SELECT id AS songplay_id, timestamp_seconds(id) AS start_time, concat('u', id) AS user_id,
               concat('s', id) AS song_id, if(id = 3, NULL, concat('a', id)) AS artist_id FROM range(9)""")
    songs = spark.sql("SELECT concat('s', id) AS song_id, 'title' AS title FROM range(1, 9)")
    artists = spark.sql("SELECT concat('a', id) AS artist_id, 'name' AS name FROM range(2, 9)")
    users = spark.sql("SELECT concat('u', id) AS user_id, 'last' AS last_name, explode(array(1, 2)) AS again FROM range(4, 9)")
    time = spark.sql("SELECT concat('1970-01-01 00:00:0', id) AS start_time FROM range(9)")
    for n, ids in ((1, [4]), (3, [4, 4, 5]), (99, [4, 4, 5, 5, 6, 6, 7, 7, 8, 8])):
        assert [r.songplay_id for r in reports.listening_report(songs, artists, users, time, fact, n).collect()] == ids


def test_join_fact_users_with_hot_listeners_from_plays(spark):
    """Salting every listener (hot keys counted on the plays) gives the same rows as no salting."""
    from playlake.operators import dimensions as dims
    from playlake.operators.skew import hot_keys
    from playlake.plans import reports

    folder = data_dir("odd")
    p = plays.filter_plays(tables.listen_events(spark, folder))
    fact = facts.fact_songplays(p, tables.song_records(spark, folder)).checkpoint()
    users = dims.dim_users(p)
    hot = hot_keys(p.select(F.col("userId").alias("user_id")), ["user_id"], rows_per_salt=3)
    salted = reports.join_fact_users(fact, users, hot_users=hot)
    plain = reports.join_fact_users(fact, users, rows_per_salt=10**12)
    assert bag(salted.collect()) == bag(plain.collect())


@pytest.mark.parametrize("column", ["song_id", "artist_id"])
def test_fact_hot_keys_estimate_and_salted_star_join(spark, column):
    """With a tiny salt size every played song / artist is hot; the join result must not change."""
    from playlake.operators import dimensions as dims
    from playlake.plans import reports

    folder = data_dir("odd")
    p = plays.filter_plays(tables.listen_events(spark, folder))
    c = tables.song_records(spark, folder)
    fact = facts.fact_songplays(p, c).checkpoint()
    hot = facts.fact_hot_keys(p, c, column, rows_per_salt=2)
    # Null ids never match in a join, so they are never hot.
    exact = fact.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 2)
    assert {r[0] for r in hot.collect()} == {r[0] for r in exact.collect()}
    if column == "song_id":
        salted = reports.join_fact_songs(fact, dims.dim_songs(c), hot_songs=hot)
        plain = reports.join_fact_songs(fact, dims.dim_songs(c), rows_per_salt=10**12)
    else:
        salted = reports.join_fact_artists(fact, dims.dim_artists(c), hot_artists=hot)
        plain = reports.join_fact_artists(fact, dims.dim_artists(c), rows_per_salt=10**12)
    assert bag(salted.collect()) == bag(plain.collect())


@pytest.mark.parametrize(("strangers", "searched"), [(3, [20]), (30, [20, 200])])
def test_report_searches_the_whole_fact_only_if_it_must(spark, monkeypatch, strangers, searched):
    # Made-up plays, one a second; the listeners of the first few have no users row.
    fact = spark.range(200).selectExpr(
        "id AS songplay_id", "timestamp_seconds(id) AS start_time", f"IF(id < {strangers}, 'x', 'u') AS user_id", "'s' AS song_id", "'a' AS artist_id")
    time = spark.range(200).selectExpr("date_format(timestamp_seconds(id), 'yyyy-MM-dd HH:mm:ss') AS start_time")
    songs, artists, users = (spark.createDataFrame([row], names) for row, names in [
        (("s", "Title"), "song_id string, title string"), (("a", "Name"), "artist_id string, name string"), (("u", "Last"), "user_id string, last_name string")])
    sizes, with_partners = [], reports._with_partners

    def counted(found, dims):
        sizes.append(found.count())
        return with_partners(found, dims)

    monkeypatch.setattr(reports, "_with_partners", counted)
    for report in (reports.listening_report, reports.listening_report_keyed):
        sizes.clear()
        assert [r.songplay_id for r in report(songs, artists, users, time, fact, 5).collect()] == list(range(strangers, strangers + 5))
        assert sizes == searched
