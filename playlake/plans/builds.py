"""The star-schema build jobs.

* `catalog_build`: catalog records -> stored songs and artists.
* `activity_build`: log + catalog -> stored users, time and songplays (plus the
  one-row-per-key users and artists tables the corrected report needs).
* `star_build`: both under one run id, then the table counts and the listening
  report over the stored tables.

Each job writes its tables and reports row counts of the tables read back
from storage, so the counts describe what is stored, not what was planned.
Writing the tables also cuts the lineage: later steps read stored Parquet and
a lost executor never forces a rebuild from the raw inputs. Inputs are not
cached; each table re-reads only the Parquet columns it needs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators.dimensions import (
    dim_artists,
    dim_artists_keyed,
    dim_songs,
    dim_time,
    dim_users,
    dim_users_keyed,
)
from playlake.operators.facts import fact_songplays
from playlake.operators.plays import filter_plays
from playlake.plans.reports import listening_report, listening_report_keyed, table_counts
from playlake.schemas import LOG_EVENT, SONG_RECORD
from playlake.sources import lake
from playlake.sources.raw_json import parse_log_lines, parse_song_files, records_only

_COUNTS = "table_name string, row_count bigint"
CATALOG_TABLES = ("songs", "artists")
ACTIVITY_TABLES = ("users", "time", "songplays")
STAR_TABLES = CATALOG_TABLES + ACTIVITY_TABLES


def read_run(spark: SparkSession, root: str, run_id: str, names=STAR_TABLES) -> dict[str, DataFrame]:
    """Open the stored tables of run `run_id` under `root` with their schemas."""
    return {n: lake.read_table(spark, lake.run_table_path(root, n, run_id), n) for n in names}


def _stored_counts(spark: SparkSession, root: str, run_id: str, names) -> DataFrame:
    return table_counts(read_run(spark, root, run_id, names), tuple(names))


def catalog_build(spark: SparkSession, catalog: DataFrame, root: str, run_id: str) -> DataFrame:
    """Store songs (partitioned by year, artist_id) and artists (unpartitioned) of run `run_id`.

    Returns (table_name, row_count) of both tables as read back from storage.
    """
    lake.write_run_tables(catalog_tables(catalog), root, run_id)
    return _stored_counts(spark, root, run_id, CATALOG_TABLES)


def catalog_tables(catalog: DataFrame) -> dict[str, DataFrame]:
    """The tables built from the catalog alone."""
    return {"songs": dim_songs(catalog), "artists": dim_artists(catalog), "artists_keyed": dim_artists_keyed(catalog)}


def activity_tables(events: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The tables built from the log (and, for the fact, the catalog)."""
    plays = filter_plays(events)
    return {
        "users": dim_users(plays),
        "users_keyed": dim_users_keyed(plays),
        "time": dim_time(plays),
        "songplays": fact_songplays(plays, catalog),
    }


def activity_build(
    spark: SparkSession, events: DataFrame, catalog: DataFrame, root: str, run_id: str
) -> DataFrame:
    """Store users, time and songplays of run `run_id` from the log and the catalog.

    Plays are events with page exactly 'NextSong'. users is unpartitioned, time
    and songplays are partitioned by year and month (UTC). Returns
    (table_name, row_count) of the three tables as read back from storage.
    """
    lake.write_run_tables(activity_tables(events, catalog), root, run_id)
    return _stored_counts(spark, root, run_id, ACTIVITY_TABLES)


@dataclass
class StarRun:
    """A finished star build: where it is stored and its results."""

    root: str
    run_id: str
    counts: DataFrame
    report: DataFrame


def stored_report(spark: SparkSession, root: str, run_id: str, n: int = 100) -> DataFrame:
    """The listening report (per-record dimensions) over the stored tables of a run."""
    t = read_run(spark, root, run_id)
    return listening_report(lake.opened_once(t["songs"]), t["artists"], t["users"], t["time"], t["songplays"], n)


def stored_report_keyed(spark: SparkSession, root: str, run_id: str, n: int = 100) -> DataFrame:
    """The corrected listening report over the stored tables of a run."""
    t = read_run(spark, root, run_id, STAR_TABLES + ("users_keyed", "artists_keyed"))
    return listening_report_keyed(
        lake.opened_once(t["songs"]), t["artists_keyed"], t["users_keyed"], t["time"], t["songplays"], n
    )


def star_build(
    spark: SparkSession, events: DataFrame, catalog: DataFrame, root: str, run_id: str | None = None,
    report_rows: int = 100,
) -> StarRun:
    """Rebuild all five star tables under one run id, then count them and run the report.

    The run id defaults to the start time ('%Y-%m-%d-%H-%M-%S-%f'). The report
    (earliest `report_rows` rows) and the row counts are computed from the
    stored tables and stored with the run as `listening_report` and
    `table_counts`.
    """
    run_id = run_id or lake.new_run_id()
    lake.write_run_tables(catalog_tables(catalog) | activity_tables(events, catalog), root, run_id)
    # Both the report and the counts read the stored songs, the report several times.
    stored = read_run(spark, root, run_id)
    stored["songs"] = lake.opened_once(stored["songs"])
    report = listening_report(
        stored["songs"], stored["artists"], stored["users"], stored["time"], stored["songplays"], report_rows
    )
    report_path = lake.run_table_path(root, "listening_report", run_id)
    counts_path = lake.run_table_path(root, "table_counts", run_id)
    # Both read the stored tables; as concurrent jobs their scans overlap.
    with ThreadPoolExecutor(max_workers=2) as pool:
        jobs = [
            pool.submit(report.write.mode("overwrite").parquet, report_path),
            pool.submit(table_counts(stored).coalesce(1).write.mode("overwrite").parquet, counts_path),
        ]
    for job in jobs:
        job.result()
    return StarRun(root, run_id, spark.read.schema(_COUNTS).parquet(counts_path), spark.read.parquet(report_path))


def stage_raw_inputs(
    spark: SparkSession, log_lines: DataFrame, song_files: DataFrame, root: str, run_id: str
) -> tuple[DataFrame, DataFrame]:
    """Parse raw log lines and catalog files once and store the typed records with the run.

    JSON parsing is the costly step, so the typed records are written as
    Parquet (cutting the lineage) and every table of the build reads them
    from there. Malformed lines and files stay visible in `corrupt_record`.
    """
    events_path = f"{root.rstrip('/')}/log_records.parquet_{run_id}"
    catalog_path = f"{root.rstrip('/')}/song_records.parquet_{run_id}"
    parse_log_lines(log_lines).write.mode("overwrite").parquet(events_path)
    parse_song_files(song_files).write.mode("overwrite").parquet(catalog_path)
    events = records_only(spark.read.parquet(events_path), LOG_EVENT)
    catalog = records_only(spark.read.parquet(catalog_path), SONG_RECORD)
    return events, catalog


def star_build_from_raw(
    spark: SparkSession, log_lines: DataFrame, song_files: DataFrame, root: str, run_id: str | None = None
) -> StarRun:
    """The whole job from raw JSON: parse log lines and catalog files, then build the star."""
    run_id = run_id or lake.new_run_id()
    events, catalog = stage_raw_inputs(spark, log_lines, song_files, root, run_id)
    return star_build(spark, events, catalog, root, run_id)


def catalog_build_from_files(spark: SparkSession, song_files: DataFrame, root: str, run_id: str) -> DataFrame:
    """The catalog job over raw catalog files: parse, then store songs and artists."""
    catalog = records_only(parse_song_files(song_files), SONG_RECORD)
    return catalog_build(spark, catalog, root, run_id)


def run_counts(spark: SparkSession, root: str, run_ids, names=STAR_TABLES) -> DataFrame:
    """(run_id, table_name, row_count) for the stored tables of several runs."""
    out = None
    for r in run_ids:
        c = _stored_counts(spark, root, r, names).select(F.lit(r).alias("run_id"), "table_name", "row_count")
        out = c if out is None else out.unionByName(c)
    return out
