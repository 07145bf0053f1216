"""Star joins and the "who played what, and when" reports.

`listening_report` joins the per-record dimensions as stored: dimensions with
repeated keys multiply fact rows, and the time join compares the second-
resolution text key with the millisecond fact timestamp, so only plays on a
whole second survive. `listening_report_keyed` is the corrected report over
one-row-per-key dimensions.

Both reports return only the earliest n rows, so they never repeat the whole
fact for all dimension rows. Semi joins keep the fact rows that have a partner in
every dimension. Each of those gives at least one report row, so the earliest n
of them are enough: a distributed top-k takes them in one pass over the fact,
and only they are joined with the dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.timeparts import text_second_to_timestamp
from playlake.operators.skew import ROWS_PER_SALT, salted_join
from playlake.sources.lake import ensure_checkpoint_dir

#: Fact rows that a report looks at first, for each row that it returns.
LOOK_AHEAD = 4

REPORT_COLUMNS = ["songplay_id", "user_id", "song_id", "last_name", "start_time", "name", "title"]


def _whole_second(ts_col: str = "start_time"):
    return F.col(ts_col).isNotNull() & (F.pmod(F.unix_millis(F.col(ts_col)), F.lit(1000)) == 0)


def time_with_instant(time: DataFrame) -> DataFrame:
    """The time dimension with `__instant`, its text key read as a UTC timestamp."""
    return time.withColumn("__instant", text_second_to_timestamp("start_time"))


def _renamed(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def join_fact_users(
    songplays: DataFrame, users: DataFrame, rows_per_salt: int = ROWS_PER_SALT, hot_users: DataFrame | None = None,
) -> DataFrame:
    """Fact rows with user attributes, once per users row of the fact's user_id.

    A listener with two users rows (two levels) doubles its fact rows. The
    fact's level and the users row's level (`user_level`) are both kept.
    `hot_users` (user_id, __salts) may name the most active listeners, e.g.
    counted on the plays, so the fact need not be computed twice.
    """
    f = songplays.select("songplay_id", "start_time", "user_id", "level")
    u = _renamed(users, {"user_id": "__user_id", "level": "user_level"})
    j = salted_join(f, u, ["user_id"], ["__user_id"], "inner", rows_per_salt, hot_users)
    return j.select(
        "songplay_id", "start_time", "user_id", "level", "first_name", "last_name", "gender", "user_level"
    )


def join_fact_songs(
    songplays: DataFrame, songs: DataFrame, rows_per_salt: int = ROWS_PER_SALT, hot_songs: DataFrame | None = None,
) -> DataFrame:
    """Fact rows with song attributes, once per songs row of the fact's song_id.

    `hot_songs` (song_id, __salts) may name the most played songs, e.g. from
    `facts.fact_hot_keys`, so the fact need not be computed twice.
    """
    f = songplays.select("songplay_id", "start_time", "user_id", "song_id")
    s = _renamed(songs.select("song_id", "title", "year", "duration"), {"song_id": "__song_id"})
    j = salted_join(f, s, ["song_id"], ["__song_id"], "inner", rows_per_salt, hot_songs)
    return j.select("songplay_id", "start_time", "user_id", "song_id", "title", "year", "duration")


def join_fact_artists(
    songplays: DataFrame, artists: DataFrame, rows_per_salt: int = ROWS_PER_SALT, hot_artists: DataFrame | None = None,
) -> DataFrame:
    """Fact rows with artist attributes, once per artists row of the fact's artist_id.

    `hot_artists` (artist_id, __salts) may name the most played artists, e.g.
    from `facts.fact_hot_keys`, so the fact need not be computed twice.
    """
    f = songplays.select("songplay_id", "start_time", "user_id", "artist_id")
    a = _renamed(artists, {"artist_id": "__artist_id", "location": "artist_location"})
    j = salted_join(f, a, ["artist_id"], ["__artist_id"], "inner", rows_per_salt, hot_artists)
    return j.select(
        "songplay_id", "start_time", "user_id", "artist_id", "name", "artist_location", "latitude", "longitude"
    )


def join_fact_time(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Fact rows with calendar attributes where the time text, read as UTC, equals start_time.

    Only fact rows on a whole second can match, so the others are dropped
    before the shuffle (the predicate is pushed towards the scan).
    """
    f = songplays.select("songplay_id", "start_time", "user_id").where(_whole_second())
    t = time_with_instant(time).drop("start_time")
    j = f.join(t, f["start_time"] == t["__instant"], "inner")
    return j.select("songplay_id", "start_time", "user_id", "hour", "day", "week", "month", "year", "weekday")


def _time_instants(time: DataFrame) -> DataFrame:
    return time_with_instant(time).select(F.col("__instant").alias("__t"), *[
        c for c in time.columns if c != "start_time"]).where(F.col("__t").isNotNull())


def _earliest(df: DataFrame, n: int) -> DataFrame:
    return df.select(*REPORT_COLUMNS).orderBy(
        F.col("start_time").asc(), F.col("songplay_id").asc(), F.col("last_name").asc_nulls_first(),
        F.col("name").asc_nulls_first(), F.col("title").asc_nulls_first(),
    ).limit(n)


def _with_partners(found: DataFrame, dims: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Fact rows that have a partner in every dimension."""
    for key, dim, dim_key in dims:
        partners = dim.select(F.col(dim_key).alias("__partner"))
        found = found.join(partners, F.col(key) == F.col("__partner"), "left_semi")
    return found


def _cut_to(rows: DataFrame, dims: list[tuple[str, DataFrame, str]]) -> list[tuple[str, DataFrame, str]]:
    """`dims` cut to the keys of a few fact rows, which are a bounded broadcast."""
    cut = []
    for key, dim, dim_key in dims:
        keys = F.broadcast(rows.select(F.col(key).alias("__key")).distinct())
        cut.append((key, dim.join(keys, F.col(dim_key) == F.col("__key"), "left_semi"), dim_key))
    return cut


def earliest_star_rows(fact: DataFrame, time_key: Column, dims: list[tuple[str, DataFrame, str]], n: int) -> DataFrame:
    """Earliest n rows, by start_time, of the fact joined with `dims`, without joining the whole fact.

    `time_key` is the fact's time join key (null where a row cannot meet a time
    row), called `__time_key` in `dims`: the fact's key, a dimension and its key
    for each join. Columns other than keys must have different names.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    found = fact.select("songplay_id", "start_time", "user_id", "song_id", "artist_id").withColumn("__time_key", time_key)
    found = found.dropna(subset=[key for key, _, _ in dims])
    earliest = lambda rows, most: rows.orderBy(F.col("start_time").asc(), F.col("songplay_id").asc()).limit(most).checkpoint(eager=True)
    first = earliest(found, LOOK_AHEAD * n)
    head = earliest(_with_partners(first, _cut_to(first, dims)), n)
    if head.count() < n and first.count() == LOOK_AHEAD * n:
        head = earliest(_with_partners(found, dims), n)
    rows = head
    for key, own, dim_key in _cut_to(head, dims):
        rows = rows.join(own, F.col(key) == F.col(dim_key))
    return _earliest(rows, n)


def listening_report(
    songs: DataFrame, artists: DataFrame, users: DataFrame, time: DataFrame, songplays: DataFrame,
    n: int = 100,
) -> DataFrame:
    """Earliest n rows of the five-table star join over the per-record dimensions.

    users, songs and artists join on their keys with every repeated row;
    time joins where its text key read as a UTC timestamp equals start_time,
    so only whole-second plays survive.
    """
    key = F.when(_whole_second(), F.col("start_time"))
    return earliest_star_rows(songplays, key, [
        ("__time_key", _time_instants(time).select("__t"), "__t"),
        ("song_id", songs.select(F.col("song_id").alias("__s"), "title"), "__s"),
        ("user_id", users.select(F.col("user_id").alias("__u"), "last_name"), "__u"),
        ("artist_id", artists.select(F.col("artist_id").alias("__a"), "name"), "__a"),
    ], n)


def listening_report_keyed(
    songs: DataFrame, artists_keyed: DataFrame, users_keyed: DataFrame, time: DataFrame,
    songplays: DataFrame, n: int = 100,
) -> DataFrame:
    """Earliest n rows of the corrected report: each fact row at most once per distinct song title.

    users and artists are one row per key; songs contribute one row per
    distinct (song_id, title); time joins on start_time truncated to the
    second, and rows with a null start_time drop.
    """
    key = F.timestamp_seconds(F.floor(F.unix_millis(F.col("start_time")) / F.lit(1000)))
    return earliest_star_rows(songplays, key, [
        ("__time_key", _time_instants(time).select("__t"), "__t"),
        ("song_id", songs.select(F.col("song_id").alias("__s"), "title").distinct(), "__s"),
        ("user_id", users_keyed.select(F.col("user_id").alias("__u"), "last_name"), "__u"),
        ("artist_id", artists_keyed.select(F.col("artist_id").alias("__a"), "name"), "__a"),
    ], n)


STAR_VIEW_NAMES = ("songs", "artists", "users", "time", "songplays")


def register_star_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register the five star tables as temp views under both documented names.

    Existing queries use both names (`songs` and `songs_table`); both
    resolve to the same table.
    """
    for name in STAR_VIEW_NAMES:
        tables[name].createOrReplaceTempView(name)
        tables[name].createOrReplaceTempView(f"{name}_table")


# The documented report: who listened to what, and when, earliest 1000 rows.
# The time text is read as a UTC instant explicitly, and the time join comes
# first because it is by far the most selective (only whole-second plays
# match), so fewer fact rows reach the dimension joins that repeat them.
SQL_LISTENING_REPORT = """
SELECT  sp.songplay_id,
        u.user_id,
        s.song_id,
        u.last_name,
        sp.start_time,
        a.name,
        s.title
FROM songplays AS sp
        JOIN time    AS t ON (try_to_timestamp(t.start_time || 'Z', 'yyyy-MM-dd HH:mm:ssX') = sp.start_time)
        JOIN users   AS u ON (u.user_id = sp.user_id)
        JOIN songs   AS s ON (s.song_id = sp.song_id)
        JOIN artists AS a ON (a.artist_id = sp.artist_id)
ORDER BY (sp.start_time)
LIMIT {limit}
"""

# The documented row counts, one COUNT(*) per star table (run under the _table names).
SQL_TABLE_COUNTS = """
SELECT 'songs' AS table_name, COUNT(*) AS row_count FROM songs_table
UNION ALL SELECT 'artists', COUNT(*) FROM artists_table
UNION ALL SELECT 'users', COUNT(*) FROM users_table
UNION ALL SELECT 'time', COUNT(*) FROM time_table
UNION ALL SELECT 'songplays', COUNT(*) FROM songplays_table
"""


def sql_listening_report(spark: SparkSession, tables: dict[str, DataFrame], limit: int = 1000) -> DataFrame:
    """Run the documented report SQL over the five tables registered as views."""
    register_star_views(spark, tables)
    return spark.sql(SQL_LISTENING_REPORT.format(limit=int(limit)))


def sql_table_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Run the documented COUNT(*) of each star table over views registered under both names."""
    register_star_views(spark, tables)
    return spark.sql(SQL_TABLE_COUNTS)


def table_counts(tables: dict[str, DataFrame], names: tuple[str, ...] = STAR_VIEW_NAMES) -> DataFrame:
    """(table_name, row_count) for each named table, every row counted."""
    parts = [tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
