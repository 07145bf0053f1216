"""Named queries over a folder of landed tables.

Every function takes a SparkSession and the folder holding the landed tables
(`listen_events`, `song_records`, `log_lines`, `song_files` as Parquet) and
returns a DataFrame. Jobs that store tables write them to a fresh folder
under the session's shared checkpoint folder.

Where a query's result is fully determined by its inputs, a DuckDB SQL text
stating the same result sits next to it (`*_SQL`), over the landed tables
registered as views under their names. Queries that hand out surrogate ids,
or whose rows are otherwise open, have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions import timeparts
from playlake.operators import dimensions as dims
from playlake.operators import as_of, facts, listening, ordering, plays, reach, sequences, spelled
from playlake.operators.skew import hot_keys
from playlake.plans import builds, key_checks, reports, song_merges
from playlake.schemas import LOG_EVENT, SONG_RECORD
from playlake.sources import lake, tables

# Parameters of the fixed-parameter queries.
REPORT_ROWS = 100
SQL_REPORT_ROWS = 1000
EARLIEST_ROWS = 100
PREVIEW_ROWS = 5
TOP_SONGS = 100
MONTH = (2024, 12)
RELEASE_YEAR = 0
RUN_IDS = ("2025-01-15-08-00-00-000000", "2025-01-16-08-00-00-000000")


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return tables.listen_events(spark, folder)


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return tables.song_records(spark, folder)


def _plays(spark: SparkSession, folder: str) -> DataFrame:
    return plays.filter_plays(_events(spark, folder))


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return facts.fact_songplays(_plays(spark, folder), _catalog(spark, folder))


def _star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    p, c = _plays(spark, folder), _catalog(spark, folder)
    return {
        "songs": dims.dim_songs(c),
        "artists": dims.dim_artists(c),
        "users": dims.dim_users(p),
        "time": dims.dim_time(p),
        "songplays": facts.fact_songplays(p, c),
    }


# ---------------------------------------------------------------- plays

FILTER_PLAYS_SQL = "SELECT * FROM listen_events WHERE page = 'NextSong'"


def filter_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Song plays of the log: rows whose page is exactly 'NextSong'."""
    return _plays(spark, folder)


MATCH_PLAYS_TO_CATALOG_SQL = """
SELECT p.event_id, p.ts, p.userId, p.level, p.sessionId, p.location, p.userAgent, p.artist, p.song,
       r.song_id, r.artist_id
FROM listen_events p JOIN song_records r ON p.artist = r.artist_name AND p.song = r.title
WHERE p.page = 'NextSong'
"""


def match_plays_to_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Each play paired with every catalog record of exactly its artist name and title."""
    return plays.match_plays_to_catalog(_plays(spark, folder), _catalog(spark, folder))


UNMATCHED_PLAYS_SQL = """
SELECT p.* FROM listen_events p
WHERE p.page = 'NextSong'
  AND NOT EXISTS (SELECT 1 FROM song_records r WHERE r.artist_name = p.artist AND r.title = p.song)
"""


def unmatched_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays that the fact drops because no catalog record matches their artist and title."""
    return plays.unmatched_plays(_plays(spark, folder), _catalog(spark, folder))


AMBIGUOUS_PLAY_MATCHES_SQL = """
WITH r AS (
  SELECT artist_name AS artist, title AS song, count(*) AS records, count(DISTINCT song_id) AS song_ids
  FROM song_records WHERE artist_name IS NOT NULL AND title IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 2),
p AS (
  SELECT artist, song, count(*) AS plays FROM listen_events
  WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL GROUP BY 1, 2)
SELECT r.artist, r.song, r.records, r.song_ids, p.plays FROM r JOIN p USING (artist, song)
"""


def ambiguous_play_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Artist and title pairs of plays that match several catalog records."""
    return plays.ambiguous_play_matches(_plays(spark, folder), _catalog(spark, folder))


# ---------------------------------------------------------------- dimensions

DIM_SONGS_SQL = "SELECT song_id, title, artist_id, year, duration FROM song_records"


def dim_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Songs dimension: one row per catalog record."""
    return dims.dim_songs(_catalog(spark, folder))


DIM_ARTISTS_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records
"""


def dim_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Artists dimension: one row per catalog record."""
    return dims.dim_artists(_catalog(spark, folder))


DIM_USERS_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_events WHERE page = 'NextSong'
"""


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users dimension: distinct user attribute tuples among plays."""
    return dims.dim_users(_plays(spark, folder))


_TIME_PARTS_SQL = """
       CAST(hour(t) AS INT) AS hour, CAST(day(t) AS INT) AS day, CAST(week(t) AS INT) AS week,
       CAST(month(t) AS INT) AS month, CAST(year(t) AS INT) AS year,
       CAST(dayofweek(t) + 1 AS INT) AS weekday"""

DIM_TIME_SQL = f"""
SELECT DISTINCT strftime(t, '%Y-%m-%d %H:%M:%S') AS start_time,{_TIME_PARTS_SQL}
FROM (SELECT make_timestamp((ts // 1000) * 1000000) AS t FROM listen_events
      WHERE page = 'NextSong' AND ts IS NOT NULL)
"""


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Time dimension: one row per distinct UTC second with a play, with calendar parts."""
    return dims.dim_time(_plays(spark, folder))


DIM_ARTISTS_KEYED_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY song_id NULLS FIRST,
        artist_name NULLS FIRST, artist_location NULLS FIRST, artist_latitude NULLS FIRST,
        artist_longitude NULLS FIRST) AS rn FROM song_records)
WHERE rn = 1
"""


def dim_artists_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected artists dimension: one row per artist, from its record with the lowest song id."""
    return dims.dim_artists_keyed(_catalog(spark, folder))


DIM_USERS_KEYED_SQL = """
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST,
        sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST, firstName NULLS FIRST,
        lastName NULLS FIRST, gender NULLS FIRST, level NULLS FIRST) AS rn
      FROM listen_events WHERE page = 'NextSong')
WHERE rn = 1
"""


def dim_users_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected users dimension: one row per listener, attributes of the latest play."""
    return dims.dim_users_keyed(_plays(spark, folder))


# ---------------------------------------------------------------- fact

def assign_songplay_id(spark: SparkSession, folder: str) -> DataFrame:
    """Matched play rows with a unique 64-bit songplay_id."""
    matched = plays.match_plays_to_catalog(
        _plays(spark, folder), _catalog(spark, folder),
        ("event_id", "ts", "userId", "sessionId"),
    )
    return facts.assign_songplay_id(matched)


def fact_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """The songplays fact: one row per play and matching catalog record."""
    return _fact(spark, folder)


def join_fact_users(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with user attributes through the per-tuple users dimension.

    The most active listeners are counted on the plays (a cheap scan) rather
    than on the fact, which would have to be matched twice.
    """
    p = _plays(spark, folder)
    hot = hot_keys(p.select(F.col("userId").alias("user_id")), ["user_id"])
    return reports.join_fact_users(_fact(spark, folder), dims.dim_users(p), hot_users=hot)


def join_fact_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with song attributes through the songs dimension (hot songs estimated from the plays)."""
    p, c = _plays(spark, folder), _catalog(spark, folder)
    hot = facts.fact_hot_keys(p, c, "song_id")
    return reports.join_fact_songs(facts.fact_songplays(p, c), dims.dim_songs(c), hot_songs=hot)


def join_fact_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with artist attributes through the per-record artists dimension (hot artists from the plays)."""
    p, c = _plays(spark, folder), _catalog(spark, folder)
    hot = facts.fact_hot_keys(p, c, "artist_id", per_record=True)
    return reports.join_fact_artists(facts.fact_songplays(p, c), dims.dim_artists(c), hot_artists=hot)


def _whole_second_plays(p: DataFrame) -> DataFrame:
    return p.where(F.pmod(F.col("ts"), F.lit(1000)) == 0)


def join_fact_time(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with calendar attributes, matching the time text key with the fact timestamp.

    Only plays on a whole second can meet a time row, so the fact is built
    from those plays alone; the rows and their calendar values are the same as
    when the whole fact is joined.
    """
    p = _plays(spark, folder)
    fact = facts.fact_songplays(_whole_second_plays(p), _catalog(spark, folder))
    return reports.join_fact_time(fact, dims.dim_time(p))


def listening_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five-table listening report over per-record dimensions, earliest 100 rows.

    As in `join_fact_time`, only whole-second plays can survive its time join,
    so the fact is built from those plays alone.
    """
    p, c = _plays(spark, folder), _catalog(spark, folder)
    fact = facts.fact_songplays(_whole_second_plays(p), c)
    return reports.listening_report(
        dims.dim_songs(c), dims.dim_artists(c), dims.dim_users(p), dims.dim_time(p), fact, REPORT_ROWS
    )


def listening_report_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected report over one-row-per-key dimensions, earliest 100 rows."""
    p, c = _plays(spark, folder), _catalog(spark, folder)
    return reports.listening_report_keyed(
        dims.dim_songs(c), dims.dim_artists_keyed(c), dims.dim_users_keyed(p), dims.dim_time(p),
        facts.fact_songplays(p, c), REPORT_ROWS,
    )


def sql_listening_report(spark: SparkSession, folder: str) -> DataFrame:
    """The documented report SQL over the five tables registered as views, 1000 rows."""
    return reports.sql_listening_report(spark, _star(spark, folder), SQL_REPORT_ROWS)


def earliest_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest 100 fact rows by start time, null start times first."""
    return ordering.earliest_plays(_fact(spark, folder), EARLIEST_ROWS)


# ---------------------------------------------------------------- sorts and previews

SORT_SONGS_SQL = DIM_SONGS_SQL + " ORDER BY song_id NULLS FIRST"


def sort_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Songs in ascending song id order."""
    return ordering.sort_songs(dims.dim_songs(_catalog(spark, folder)))


SORT_ARTISTS_SQL = DIM_ARTISTS_SQL + " ORDER BY artist_id DESC NULLS LAST"


def sort_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Artists in descending artist id order."""
    return ordering.sort_artists(dims.dim_artists(_catalog(spark, folder)))


SORT_USERS_SQL = DIM_USERS_SQL + " ORDER BY last_name NULLS FIRST"


def sort_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users ordered by last name."""
    return ordering.sort_users(dims.dim_users(_plays(spark, folder)))


SORT_TIME_SQL = DIM_TIME_SQL + " ORDER BY start_time"


def sort_time(spark: SparkSession, folder: str) -> DataFrame:
    """Time rows in chronological order."""
    return ordering.sort_time(dims.dim_time(_plays(spark, folder)))


def sort_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows ordered by listener id text, then session."""
    return ordering.sort_songplays(_fact(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Five catalog records, in no defined order."""
    return ordering.preview_rows(_catalog(spark, folder), PREVIEW_ROWS)


# ---------------------------------------------------------------- counts

COUNT_ROWS_SQL = """
SELECT 'listen_events' AS table_name, count(*) AS row_count FROM listen_events
UNION ALL SELECT 'log_lines', count(*) FROM log_lines
UNION ALL SELECT 'song_records', count(*) FROM song_records
UNION ALL SELECT 'song_files', count(*) FROM song_files
"""


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each landed input table, every row counted."""
    names = ("listen_events", "log_lines", "song_records", "song_files")
    return reports.table_counts({n: tables.read_input(spark, folder, n) for n in names}, names)


_STAR_COUNTS_SQL = """
SELECT 'songs' AS table_name, (SELECT count(*) FROM song_records) AS row_count
UNION ALL SELECT 'artists', (SELECT count(*) FROM song_records)
UNION ALL SELECT 'users', (SELECT count(*) FROM (SELECT DISTINCT userId, firstName, lastName, gender, level
                           FROM listen_events WHERE page = 'NextSong'))
UNION ALL SELECT 'time', (SELECT count(DISTINCT ts // 1000) FROM listen_events WHERE page = 'NextSong')
UNION ALL SELECT 'songplays', (SELECT count(*) FROM listen_events p JOIN song_records r
                               ON p.artist = r.artist_name AND p.song = r.title WHERE p.page = 'NextSong')
"""
TABLE_COUNTS_SQL = _STAR_COUNTS_SQL
SQL_TABLE_COUNTS_SQL = _STAR_COUNTS_SQL
STAR_BUILD_SQL = _STAR_COUNTS_SQL


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the five star tables."""
    return reports.table_counts(_star(spark, folder))


def sql_table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The documented COUNT(*) of each star table, over views under both names."""
    return reports.sql_table_counts(spark, _star(spark, folder))


# ---------------------------------------------------------------- time functions

EPOCH_MS_TO_TIMESTAMP_SQL = "SELECT event_id, ts, make_timestamp(ts * 1000) AS timestamp FROM listen_events"


def epoch_ms_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's epoch-millisecond time as a timestamp, milliseconds kept."""
    return _events(spark, folder).select("event_id", "ts", timeparts.epoch_ms_to_timestamp("ts").alias("timestamp"))


EPOCH_MS_TO_DATETIME_SQL = """
SELECT event_id, ts, strftime(make_timestamp((ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') AS datetime
FROM listen_events
"""


def epoch_ms_to_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's time as 'yyyy-MM-dd HH:mm:ss' UTC text, milliseconds dropped."""
    return _events(spark, folder).select("event_id", "ts", timeparts.epoch_ms_to_datetime("ts").alias("datetime"))


def _calendar(spark: SparkSession, folder: str, part: str) -> DataFrame:
    return _events(spark, folder).select("event_id", "ts", timeparts.calendar_columns("ts")[part].alias(part))


def _calendar_sql(part: str, expr: str) -> str:
    return (f"SELECT event_id, ts, CAST({expr} AS INT) AS {part} "
            f"FROM (SELECT event_id, ts, make_timestamp(ts * 1000) AS t FROM listen_events)")


CALENDAR_HOUR_SQL = _calendar_sql("hour", "hour(t)")
CALENDAR_DAY_SQL = _calendar_sql("day", "day(t)")
CALENDAR_WEEK_SQL = _calendar_sql("week", "week(t)")
CALENDAR_MONTH_SQL = _calendar_sql("month", "month(t)")
CALENDAR_YEAR_SQL = _calendar_sql("year", "year(t)")
CALENDAR_WEEKDAY_SQL = _calendar_sql("weekday", "dayofweek(t) + 1")


def calendar_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hour of day (UTC) of each event."""
    return _calendar(spark, folder, "hour")


def calendar_day(spark: SparkSession, folder: str) -> DataFrame:
    """Day of month (UTC) of each event."""
    return _calendar(spark, folder, "day")


def calendar_week(spark: SparkSession, folder: str) -> DataFrame:
    """ISO week number (UTC) of each event."""
    return _calendar(spark, folder, "week")


def calendar_month(spark: SparkSession, folder: str) -> DataFrame:
    """Month (UTC) of each event."""
    return _calendar(spark, folder, "month")


def calendar_year(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar year (UTC) of each event."""
    return _calendar(spark, folder, "year")


def calendar_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Day of week (UTC) of each event, Sunday = 1."""
    return _calendar(spark, folder, "weekday")


# ---------------------------------------------------------------- sinks

WRITE_SONGS_SQL = """
SELECT song_id, title, CASE WHEN artist_id = '' THEN NULL ELSE artist_id END AS artist_id, year, duration
FROM song_records
"""


def write_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Store songs partitioned by year and artist, then read them back."""
    path = lake.shared_work_dir(spark) + "/songs"
    lake.write_songs(dims.dim_songs(_catalog(spark, folder)), path)
    return lake.read_songs(spark, path)


WRITE_ARTISTS_SQL = DIM_ARTISTS_SQL


def write_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Store artists unpartitioned, then read them back."""
    path = lake.shared_work_dir(spark) + "/artists"
    lake.write_artists(dims.dim_artists(_catalog(spark, folder)), path)
    return lake.read_table(spark, path, "artists")


WRITE_USERS_SQL = DIM_USERS_SQL


def write_users(spark: SparkSession, folder: str) -> DataFrame:
    """Store users unpartitioned, then read them back."""
    path = lake.shared_work_dir(spark) + "/users"
    lake.write_users(dims.dim_users(_plays(spark, folder)), path)
    return lake.read_table(spark, path, "users")


WRITE_TIME_SQL = DIM_TIME_SQL


def write_time(spark: SparkSession, folder: str) -> DataFrame:
    """Store the time dimension partitioned by year and month, then read it back."""
    path = lake.shared_work_dir(spark) + "/time"
    lake.write_time(dims.dim_time(_plays(spark, folder)), path)
    return lake.read_time(spark, path)


def write_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact partitioned by year and month of start_time, then read it back."""
    path = lake.shared_work_dir(spark) + "/songplays"
    lake.write_songplays(_fact(spark, folder), path)
    return lake.read_table(spark, path, "songplays")


SONGS_FOR_YEAR_SQL = WRITE_SONGS_SQL + f" WHERE year = {RELEASE_YEAR}"


def songs_for_year(spark: SparkSession, folder: str) -> DataFrame:
    """Stored songs of release year 0 (unknown), read through the year partitions only."""
    path = lake.shared_work_dir(spark) + "/songs"
    lake.write_songs(dims.dim_songs(_catalog(spark, folder)), path)
    return lake.read_songs(spark, path, RELEASE_YEAR)


def songplays_for_month(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fact rows of December 2024, read through the year and month partitions only."""
    path = lake.shared_work_dir(spark) + "/songplays"
    lake.write_songplays(_fact(spark, folder), path)
    y, m = MONTH
    return lake.read_table(spark, path, "songplays").where((F.col("year") == y) & (F.col("month") == m))


# ---------------------------------------------------------------- raw JSON

def _json_record_sql(text: str, source: str, keep: str, schema, where: str = "TRUE") -> str:
    """DuckDB SQL parsing JSON object texts into `schema` fields plus corrupt_record."""
    cols, fits = [], []
    for f in schema.fields:
        path, kind = f"'$.{f.name}'", f.dataType.typeName()
        jt, raw = f"json_type(__o, {path})", f"json_extract(__o, {path})"
        if kind == "long":
            v = f"CASE WHEN {jt} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({raw} AS BIGINT) END"
            fits.append(f"({jt} IS NULL OR {jt} = 'NULL' OR ({v}) IS NOT NULL)")
        elif kind == "double":
            v = f"CASE WHEN {jt} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({raw} AS DOUBLE) END"
            fits.append(f"({jt} IS NULL OR {jt} IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))")
        else:
            v = (f"CASE WHEN {jt} = 'VARCHAR' THEN json_extract_string(__o, {path}) "
                 f"WHEN {jt} <> 'NULL' THEN CAST({raw} AS VARCHAR) END")
        cols.append(f"{v} AS {f.name}")
    corrupt = f"CASE WHEN __o IS NOT NULL AND {' AND '.join(fits)} THEN NULL ELSE {text} END AS corrupt_record"
    return (
        f"WITH __a AS (SELECT {keep}, {text}, CASE WHEN json_valid({text}) THEN {text} END AS __j "
        f"FROM {source} WHERE {where}), "
        f"__b AS (SELECT *, CASE WHEN json_type(__j) = 'OBJECT' THEN __j END AS __o FROM __a) "
        f"SELECT {keep}, {', '.join(cols)}, {corrupt} FROM __b"
    )


LOAD_LOG_LINES_SQL = _json_record_sql(
    "line", "log_lines", "file_path, line_no", LOG_EVENT, "regexp_matches(line, '[^ \\t\\n\\r\\f\\x0B]')"
)
LOAD_SONG_FILES_SQL = _json_record_sql("content", "song_files", "path", SONG_RECORD)

STAR_BUILD_FROM_RAW_SQL = f"""
WITH ev AS ({LOAD_LOG_LINES_SQL}), cat AS ({LOAD_SONG_FILES_SQL}),
p AS (SELECT * FROM ev WHERE page = 'NextSong')
SELECT 'songs' AS table_name, (SELECT count(*) FROM cat) AS row_count
UNION ALL SELECT 'artists', (SELECT count(*) FROM cat)
UNION ALL SELECT 'users', (SELECT count(*) FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM p))
UNION ALL SELECT 'time', (SELECT count(DISTINCT ts // 1000) FROM p)
UNION ALL SELECT 'songplays', (SELECT count(*) FROM p JOIN cat c ON p.artist = c.artist_name AND p.song = c.title)
"""


# ---------------------------------------------------------------- builds

CATALOG_BUILD_SQL = """
SELECT 'songs' AS table_name, count(*) AS row_count FROM song_records
UNION ALL SELECT 'artists', count(*) FROM song_records
"""


def catalog_build(spark: SparkSession, folder: str) -> DataFrame:
    """Store songs and artists of a new run and report their stored row counts."""
    root = lake.shared_work_dir(spark)
    return builds.catalog_build(spark, _catalog(spark, folder), root, lake.new_run_id())


ACTIVITY_BUILD_SQL = """
SELECT 'users' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT userId, firstName, lastName, gender,
       level FROM listen_events WHERE page = 'NextSong')) AS row_count
UNION ALL SELECT 'time', (SELECT count(DISTINCT ts // 1000) FROM listen_events WHERE page = 'NextSong')
UNION ALL SELECT 'songplays', (SELECT count(*) FROM listen_events p JOIN song_records r
                               ON p.artist = r.artist_name AND p.song = r.title WHERE p.page = 'NextSong')
"""


def activity_build(spark: SparkSession, folder: str) -> DataFrame:
    """Store users, time and songplays of a new run and report their stored row counts."""
    root = lake.shared_work_dir(spark)
    return builds.activity_build(spark, _events(spark, folder), _catalog(spark, folder), root, lake.new_run_id())


def star_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all five star tables under one run id; stored row counts (the report is stored too)."""
    root = lake.shared_work_dir(spark)
    return builds.star_build(spark, _events(spark, folder), _catalog(spark, folder), root).counts


STAR_BUILD_RERUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r}' AS run_id, table_name, row_count FROM ({_STAR_COUNTS_SQL})" for r in RUN_IDS
)


def star_build_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Build run R1 twice (a restart) and then R2; row counts of both stored runs."""
    root = lake.shared_work_dir(spark)
    r1, r2 = RUN_IDS
    events, catalog = _events(spark, folder), _catalog(spark, folder)
    builds.star_build(spark, events, catalog, root, r1)
    builds.star_build(spark, events, catalog, root, r1)
    builds.star_build(spark, events, catalog, root, r2)
    return builds.run_counts(spark, root, RUN_IDS)


def star_build_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job from raw log lines and catalog files; stored row counts of the five tables."""
    root = lake.shared_work_dir(spark)
    return builds.star_build_from_raw(
        spark, tables.log_lines(spark, folder), tables.song_files(spark, folder), root
    ).counts


CATALOG_BUILD_FROM_FILES_SQL = """
SELECT 'songs' AS table_name, count(*) AS row_count FROM song_files
UNION ALL SELECT 'artists', count(*) FROM song_files
"""


def catalog_build_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog job over raw catalog files: parse, store songs and artists, count them."""
    root = lake.shared_work_dir(spark)
    return builds.catalog_build_from_files(spark, tables.song_files(spark, folder), root, lake.new_run_id())


def stored_listening_report(spark: SparkSession, folder: str) -> DataFrame:
    """The corrected report answered from the stored tables of a fresh run."""
    root = lake.shared_work_dir(spark)
    run = builds.star_build(spark, _events(spark, folder), _catalog(spark, folder), root)
    return builds.stored_report_keyed(spark, root, run.run_id, REPORT_ROWS)


def read_run_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Open run R1's stored songplays table (another run stored beside it is not mixed in)."""
    root = lake.shared_work_dir(spark)
    for run_id in RUN_IDS:
        lake.write_run_table(_fact(spark, folder), root, "songplays", run_id)
    return builds.read_run(spark, root, RUN_IDS[0], ("songplays",))["songplays"]


# ---------------------------------------------------------------- analytics over the star

PLAYS_BY_HOUR_SQL = """
SELECT CAST(hour(make_timestamp(p.ts * 1000)) AS INT) AS hour, p.level, count(*) AS plays
FROM listen_events p JOIN song_records r ON p.artist = r.artist_name AND p.song = r.title
WHERE p.page = 'NextSong' AND p.ts IS NOT NULL
GROUP BY 1, 2
"""


def plays_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per UTC hour of day and subscription level: when listeners play catalog songs."""
    rows = facts.songplay_rows(_plays(spark, folder), _catalog(spark, folder))
    return plays.plays_by_hour(rows)


LEVEL_SWITCHERS_SQL = """
SELECT userId AS user_id,
       min(CASE WHEN level = 'free' THEN make_timestamp(ts * 1000) END) AS first_free,
       min(CASE WHEN level = 'paid' THEN make_timestamp(ts * 1000) END) AS first_paid,
       count(*) FILTER (WHERE level = 'free') AS free_plays,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL
GROUP BY userId
HAVING count(*) FILTER (WHERE level = 'free') > 0 AND count(*) FILTER (WHERE level = 'paid') > 0
"""


def level_switchers(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners who played on both the free and the paid level, with when each level was first seen."""
    return plays.level_switchers(_plays(spark, folder))


SESSION_LISTENING_SQL = """
SELECT sessionId AS session_id, userId AS user_id, count(*) AS plays, sum(length) AS seconds
FROM (SELECT DISTINCT event_id, sessionId, userId, length, artist, song FROM listen_events WHERE page = 'NextSong') p
WHERE EXISTS (SELECT 1 FROM song_records r WHERE r.artist_name = p.artist AND r.title = p.song)
GROUP BY ALL
"""


def session_listening(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and seconds listened of each listening session, resent events counted once."""
    return listening.session_listening(_plays(spark, folder), _catalog(spark, folder))


TOP_SONGS_BY_MONTH_SQL = f"""
WITH once AS (
    SELECT DISTINCT make_timestamp(p.ts * 1000) AS start_time, p.userId, p.sessionId, r.song_id
    FROM listen_events p JOIN song_records r ON p.artist = r.artist_name AND p.song = r.title
    WHERE p.page = 'NextSong' AND p.ts IS NOT NULL),
counted AS (SELECT year(start_time) AS year, month(start_time) AS month, song_id, count(*) AS plays FROM once GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY year, month ORDER BY plays DESC) AS rank FROM counted)
SELECT year, month, rank, song_id, (SELECT min(title) FROM song_records r WHERE r.song_id = ranked.song_id) AS title, plays
FROM ranked WHERE rank <= {TOP_SONGS}
"""


def top_songs_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The most played songs of each calendar month, counted in the stored fact."""
    return listening.top_songs_by_month(write_songplays(spark, folder), _catalog(spark, folder), TOP_SONGS)


# ---------------------------------------------------------------- upkeep of a star

_KEY_CHECK_SQL = """
SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS row_count,
       (SELECT count(*) FROM {name} WHERE {key} IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT {key} FROM {name} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM songplays f WHERE NOT EXISTS (SELECT 1 FROM {name} d WHERE d.{key} = f.{key})) AS dropped_plays,
       (SELECT count(*) FROM songplays f JOIN (SELECT {key} FROM {name} GROUP BY 1 HAVING count(*) > 1) d USING ({key})) AS multiplied_plays
"""
STAR_KEY_CHECK_SQL = """
WITH plays AS (SELECT * FROM listen_events WHERE page = 'NextSong'),
songplays AS (SELECT p.userId AS user_id, r.song_id, r.artist_id, p.ts AS start_time
              FROM plays p JOIN song_records r ON p.artist = r.artist_name AND p.song = r.title),
users AS (SELECT DISTINCT userId AS user_id, firstName, lastName, gender, level FROM plays),
songs AS (SELECT song_id FROM song_records), artists AS (SELECT artist_id FROM song_records),
time AS (SELECT DISTINCT ts // 1000 * 1000 AS start_time FROM plays WHERE ts IS NOT NULL)
""" + "UNION ALL".join(_KEY_CHECK_SQL.format(name=name, key=key) for name, key in key_checks.DIMENSION_KEYS.items())


def star_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Null and repeated keys of each dimension, and the fact rows that the report's joins drop or multiply."""
    p, c = _plays(spark, folder), _catalog(spark, folder)
    return key_checks.star_key_check(_star(spark, folder) | {"songplays": facts.songplay_rows(p, c)})


def _counts_over(events: str, catalog: str) -> str:
    return _STAR_COUNTS_SQL.replace("listen_events", events).replace("song_records", catalog)


STAR_UPDATE_SQL = f"""
WITH all_events AS (SELECT {", ".join(LOG_EVENT.names)} FROM listen_events
                    UNION ALL SELECT {", ".join(LOG_EVENT.names)} FROM ({LOAD_LOG_LINES_SQL})),
all_records AS (SELECT {", ".join(SONG_RECORD.names)} FROM song_records
                UNION ALL SELECT {", ".join(SONG_RECORD.names)} FROM ({LOAD_SONG_FILES_SQL}))
SELECT table_name, b.row_count AS rows_before, a.row_count
FROM ({_STAR_COUNTS_SQL}) b JOIN ({_counts_over("all_events", "all_records")}) a USING (table_name)
"""


_ONE_PER_TABLE = {
    "songs": DIM_SONGS_SQL, "artists": DIM_ARTISTS_SQL, "users": DIM_USERS_SQL, "time": DIM_TIME_SQL,
    "songplays": """SELECT p.ts, p.userId, p.level, r.song_id, r.artist_id, p.sessionId, p.location, p.userAgent
                    FROM listen_events p JOIN song_records r ON p.artist = r.artist_name AND p.song = r.title WHERE p.page = 'NextSong'"""}
COMPARE_RUNS_SQL = f"WITH other_records AS ({LOAD_SONG_FILES_SQL})" + "UNION ALL".join(
    f"""
SELECT '{name}' AS table_name, (SELECT count(*) FROM (({a}) INTERSECT ALL ({b}))) AS in_both,
       (SELECT count(*) FROM (({a}) EXCEPT ALL ({b}))) AS only_first, (SELECT count(*) FROM (({b}) EXCEPT ALL ({a}))) AS only_second
""" for name, a in _ONE_PER_TABLE.items() for b in [a.replace("song_records", "other_records")])


ERASE_LISTENERS_SQL = f"""
WITH others AS (
    SELECT * FROM listen_events WHERE userId IS NULL OR userId = '' OR userId NOT IN (
        SELECT userId FROM listen_events WHERE page = 'Cancellation Confirmation' AND userId IS NOT NULL))
SELECT table_name, b.row_count AS rows_before, a.row_count
FROM ({_STAR_COUNTS_SQL}) b JOIN ({_counts_over("others", "song_records")}) a USING (table_name)
"""


MERGE_SONG_FILES_SQL = f"""
WITH newest AS (
    SELECT song_id, title, artist_id, year, duration
    FROM ({_json_record_sql("content", "song_files", "path, modified_at", SONG_RECORD)}) WHERE corrupt_record IS NULL AND song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY modified_at DESC, path DESC) = 1)
SELECT * FROM newest
UNION ALL
SELECT song_id, title, artist_id, year, duration FROM song_records WHERE song_id NOT IN (SELECT song_id FROM newest)
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title NULLS FIRST, artist_id NULLS FIRST, year NULLS FIRST, duration NULLS FIRST) = 1
"""


def merge_song_files(spark: SparkSession, folder: str) -> DataFrame:
    """Store one row per catalog song, merge the catalog files into them, and read the songs as they are then."""
    root = lake.shared_work_dir(spark)
    song_merges.store_catalog_songs(_catalog(spark, folder), root, RUN_IDS[0])
    song_merges.merge_song_files(tables.song_files(spark, folder), root, RUN_IDS[1])
    return song_merges.current_songs(spark, root, RUN_IDS)


# ---------------------------------------------------------------- listeners and artists over time

LEVEL_AT_PLAY_SQL = f"""
WITH p AS (SELECT * FROM ({LOAD_LOG_LINES_SQL}) WHERE page = 'NextSong'),
seen AS (SELECT userId, ts, max_by(level, event_id) AS level FROM listen_events
         WHERE level IS NOT NULL AND ts IS NOT NULL AND userId != '' GROUP BY ALL)
SELECT p.file_path, p.line_no, p.event_id, p.userId AS user_id, make_timestamp(p.ts * 1000) AS start_time, p.level,
       s.level AS level_then, make_timestamp(s.ts * 1000) AS level_seen_at
FROM p ASOF LEFT JOIN seen s ON p.userId = s.userId AND p.ts >= s.ts
"""


USERS_HISTORY_SQL = """
WITH once AS (
    SELECT userId, ts, firstName, lastName, gender, level FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userId, ts ORDER BY sessionId DESC, itemInSession DESC, firstName NULLS FIRST,
                               lastName NULLS FIRST, gender NULLS FIRST, level NULLS FIRST) = 1),
starts AS (
    SELECT * FROM once WINDOW w AS (PARTITION BY userId ORDER BY ts)
    QUALIFY lag(ts) OVER w IS NULL OR lag(row(firstName, lastName, gender, level)) OVER w IS DISTINCT FROM row(firstName, lastName, gender, level))
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY userId ORDER BY ts) * 1000) AS valid_to
FROM starts
"""


def users_history(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which a listener's name, gender and level stayed the same."""
    last_of = F.min(F.struct(-F.col("sessionId"), -F.col("itemInSession"), "firstName", "lastName", "gender", "level"))
    once = _plays(spark, folder).where("ts IS NOT NULL").groupBy("userId", "ts").agg(last_of.alias("r")).select("userId", "ts", "r.*")
    found = as_of.periods(once, "userId", "ts", ["firstName", "lastName", "gender", "level"])
    return found.select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level",
        F.timestamp_millis("valid_from").alias("valid_from"), F.timestamp_millis("valid_to").alias("valid_to"))


DAY_COMPLETENESS_SQL = """
SELECT CAST(p.at AS DATE) AS day, count(*) AS plays, count(*) FILTER (WHERE a.at < CAST(p.at AS DATE) + INTERVAL 1 DAY) AS plays_at_midnight,
       max(a.at) AS complete_at
FROM (SELECT event_id, make_timestamp(min(ts) * 1000) AS at FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1) p
LEFT JOIN (SELECT event_id, min(arrived_at) AT TIME ZONE 'UTC' AS at FROM event_arrivals GROUP BY 1) a USING (event_id)
GROUP BY 1
"""


def day_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each day's plays were there at midnight, and when the last one came in."""
    return listening.day_completeness(_plays(spark, folder), tables.event_arrivals(spark, folder))


def artist_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listeners of each artist by month and so far, from stored monthly summaries."""
    path = lake.shared_work_dir(spark) + "/listeners"
    reach.monthly_listeners(_plays(spark, folder), _catalog(spark, folder)).write.parquet(path)
    return reach.artist_reach(spark.read.parquet(path))


def suggest_catalog_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest catalog songs of plays that match none exactly, up to two edits away."""
    return spelled.suggest_catalog_matches(unmatched_plays(spark, folder), _catalog(spark, folder))


def song_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Songs that are played in the same order in at least 5% of all sessions."""
    return sequences.song_sequences(_plays(spark, folder), _catalog(spark, folder))
