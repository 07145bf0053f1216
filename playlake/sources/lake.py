"""The stored star schema: Parquet tables under a root, one folder per table and run.

A run stores table NAME at `<root>/<NAME>_table.parquet_<run_id>`. A new run
id leaves earlier runs in place; writing the same run id again replaces that
run's tables, so a job restarted after a failure (even over partial output)
ends with exactly one copy of each table.

Layout choices for scale:
* songs are partitioned by year and artist_id, which makes one folder per
  artist and year. Rows are hash-clustered on those columns into
  about one task per 1,000 folders first, so every folder is written by
  one task as one file and the folders are spread over all tasks. On a local
  or mounted file system `local_folders` writes the files. Records
  with neither year nor artist (unreadable ones) share a folder that can grow
  with the catalog, so they are spread over the tasks. (Adaptive coalescing
  is avoided here: it would merge a small catalog into one task that then
  writes every folder alone.)
* time is partitioned by year and month. It has one row per second, so it
  is clustered with a REBALANCE hint: adaptive execution splits a large
  month into well-sized files and merges small ones.
* songplays is partitioned by year and month too, but is not reshuffled: it
  is the largest table and has only a handful of month folders, so each
  task writes at most that many files.
* Tables are read back with their declared schema (no inference), so
  partition columns keep their types and come last, as stored.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.schemas import PARTITION_COLUMNS, SONGS, column_names, stored_schema
from playlake.sources.local_folders import local_path, read_folders, write_folders

RUN_ID_FORMAT = "%Y-%m-%d-%H-%M-%S-%f"

# Tables clustered on their partition columns before writing, and how.
_HASH_CLUSTERED = {"songs"}
_REBALANCED = {"time"}
FOLDERS_PER_TASK = 1000


def new_run_id(now: _dt.datetime | None = None) -> str:
    """A run id from the run's start time, e.g. '2025-01-05-10-00-00-000000'."""
    return (now or _dt.datetime.now()).strftime(RUN_ID_FORMAT)


def run_table_path(root: str, name: str, run_id: str) -> str:
    """Where run `run_id` stores table `name` under `root`."""
    return f"{root.rstrip('/')}/{name}_table.parquet_{run_id}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, from `spark.checkpoint.dir` or the SparkContext.

    Only when neither is set is a local temporary folder created and set as the
    checkpoint folder; on a cluster, whose machines could not share it, that is
    an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if sc.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        base = tempfile.mkdtemp(prefix="playlake-")
    sc.setCheckpointDir(base)
    return base


def shared_work_dir(spark: SparkSession) -> str:
    """A new, empty folder for this job's stored output, under the session's checkpoint folder.

    On a cluster `spark.checkpoint.dir` names a shared file system folder. Only
    when it is unset (a local session) is a local temporary folder used, and it
    is then also set as the session's checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/playlake-{uuid.uuid4().hex}"


def write_table(
    df: DataFrame, path: str, name: str, partition_by: tuple[str, ...] | None = None, more: tuple[str, ...] = ()
) -> None:
    """Write star table `name` to `path` as Parquet with its layout, replacing what was there.

    `partition_by` overrides the table's standard partition columns; reading
    such a table back needs a schema with those columns last. `more` names
    columns to store that are not part of the table; `read_table` ignores them.
    """
    parts = list(PARTITION_COLUMNS[name] if partition_by is None else partition_by)
    out = df.select(*column_names(stored_schema(name)), *more)
    if parts and name in _HASH_CLUSTERED:
        folders = out.agg(F.approx_count_distinct(F.struct(*parts))).first()[0]
        n = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), folders // FOLDERS_PER_TASK)
        unknown = reduce(and_, [F.col(c).isNull() for c in parts])
        out = out.repartition(n, *parts, F.when(unknown, F.pmod(F.xxhash64(*out.columns), F.lit(n))))
        local = local_path(df.sparkSession, path)
        if local:
            write_folders(out, local, parts)
            return
    elif parts and name in _REBALANCED:
        out = out.hint("rebalance", *parts)
    # "static" replaces the whole table, whatever the session prefers.
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*parts).parquet(path)


def read_table(spark: SparkSession, path: str, name: str, more: tuple[T.StructField, ...] = ()) -> DataFrame:
    """Read star table `name` from `path` with its stored schema (partition columns last), then the columns `more`."""
    schema = T.StructType([*stored_schema(name).fields, *more])
    if name in _HASH_CLUSTERED:
        return read_folders(spark, path, schema, PARTITION_COLUMNS[name])
    return spark.read.schema(schema).parquet(path)


def opened_once(stored: DataFrame) -> DataFrame:
    """The rows of a table in very many files, kept in the checkpoint folder for steps that read them several times."""
    ensure_checkpoint_dir(stored.sparkSession)
    return stored.checkpoint()


def with_month_partition(songplays: DataFrame) -> DataFrame:
    """The fact with year and month (int, UTC) of start_time added for partitioning."""
    from playlake.functions.timeparts import utc_date

    ms = F.unix_millis(F.col("start_time"))
    d = utc_date(ms)
    return songplays.withColumn("year", F.year(d)).withColumn("month", F.month(d))


def write_run_table(df: DataFrame, root: str, name: str, run_id: str) -> str:
    """Store star table `name` as run `run_id` under `root`; returns its path.

    A new run id leaves earlier runs in place; the same run id replaces that
    run's copy of the table.
    """
    path = run_table_path(root, name, run_id)
    if name == "songplays":
        df = with_month_partition(df)
    write_table(df, path, name)
    return path


def write_run_tables(tables: dict[str, DataFrame], root: str, run_id: str, parallel: bool = True) -> None:
    """Store several star tables of run `run_id` under `root`.

    The writes are independent Spark jobs; by default they are submitted
    together from a few threads so that small or commit-bound writes (one
    folder per artist and year) overlap with the others instead of leaving
    the cluster idle. A failed write raises after the others finished.
    """
    if not parallel or len(tables) < 2:
        for name, df in tables.items():
            write_run_table(df, root, name, run_id)
        return
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = [pool.submit(write_run_table, df, root, name, run_id) for name, df in tables.items()]
    for f in futures:
        f.result()


def write_songs(songs: DataFrame, path: str, partition_by: tuple[str, ...] | None = None) -> None:
    """Store songs partitioned by year, then artist_id ('' and null share the null folder).

    One folder per artist and year means one small file each; a large catalog
    may prefer `partition_by=("year",)`.
    """
    write_table(songs, path, "songs", partition_by)


def write_artists(artists: DataFrame, path: str) -> None:
    """Store artists unpartitioned."""
    write_table(artists, path, "artists")


def write_users(users: DataFrame, path: str) -> None:
    """Store users unpartitioned."""
    write_table(users, path, "users")


def write_time(time: DataFrame, path: str) -> None:
    """Store the time dimension partitioned by year and month."""
    write_table(time, path, "time")


def write_songplays(songplays: DataFrame, path: str) -> None:
    """Store the fact partitioned by the UTC year and month of start_time (null start_time: null folder)."""
    write_table(with_month_partition(songplays), path, "songplays")


def read_songs(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """Stored songs in table column order (song_id, title, artist_id, year, duration).

    With `year`, only the folder of that release year is listed and read.
    """
    if year is not None:
        folder = f"{path.rstrip('/')}/year={year}"
        if not exists(spark, folder):
            return spark.createDataFrame([], SONGS)
        path = folder
    return read_table(spark, path, "songs").select(*SONGS.names)


def read_time(spark: SparkSession, path: str) -> DataFrame:
    """Stored time rows in table column order."""
    return read_table(spark, path, "time").select(
        "start_time", "hour", "day", "week", "month", "year", "weekday"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
