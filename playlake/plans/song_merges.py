"""Merging newly landed catalog files into stored songs: one current row per song.

A merge is stored like a run, under a run id of its own, and holds only the
songs of its files. Each stored row keeps when its file was written and the
file's path, and the newest row of a song is the current one. So merges may
come in any order, a merge that was stopped is simply repeated, and no merge
writes the whole catalog again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.sources import lake
from playlake.sources.raw_json import parse_song_files

SONG_COLUMNS = ("song_id", "title", "artist_id", "year", "duration")

# Stored beside each song: its file, and whether its artist id is '', which shares the folder of null.
VERSION_FIELDS = (
    T.StructField("modified_at", T.TimestampType()), T.StructField("path", T.StringType()), T.StructField("has_blank_artist", T.BooleanType()))


def _store(songs: DataFrame, root: str, run_id: str) -> None:
    rows = songs.withColumn("has_blank_artist", F.col("artist_id").eqNullSafe(""))
    lake.write_table(rows, lake.run_table_path(root, "songs", run_id), "songs", more=tuple(f.name for f in VERSION_FIELDS))


def store_catalog_songs(catalog: DataFrame, root: str, run_id: str) -> None:
    """Store one row per song of the catalog records as run `run_id`.

    Of records that differ, the smallest (title, artist_id, year, duration) stays, nulls first.
    """
    first = catalog.groupBy("song_id").agg(F.min(F.struct("title", "artist_id", "year", "duration")).alias("r")).select("song_id", "r.*")
    _store(first.withColumns({"modified_at": F.lit(None).cast("timestamp"), "path": F.lit(None).cast("string")}), root, run_id)


def merge_song_files(files: DataFrame, root: str, merge_id: str) -> None:
    """Store the songs of raw catalog files (path, modified_at, content) as merge `merge_id`.

    Of several files with one song, the one written last counts, then the one
    with the greatest path. Files that are malformed or name no song are stored
    apart, as `rejected_song_files` of the merge. The same id replaces an earlier attempt.
    """
    parsed = parse_song_files(files, "modified_at")
    counts = F.col("corrupt_record").isNull() & F.col("song_id").isNotNull()
    parsed.where(~counts).write.mode("overwrite").parquet(lake.run_table_path(root, "rejected_song_files", merge_id))
    _store(newest(parsed.where(counts)), root, merge_id)


def newest(versions: DataFrame) -> DataFrame:
    """The row of each song that was written last. Rows without a file are older than all others."""
    written = F.struct("modified_at", "path")
    row = F.struct("title", "artist_id", "year", "duration", "modified_at", "path")
    return versions.groupBy("song_id").agg(F.max_by(row, written).alias("r")).select("song_id", "r.*")


def current_songs(spark: SparkSession, root: str, run_ids: Sequence[str]) -> DataFrame:
    """One row per song from a stored run and its merges, given in any order."""
    runs = [lake.read_table(spark, lake.run_table_path(root, "songs", r), "songs", VERSION_FIELDS) for r in run_ids]
    versions = reduce(DataFrame.unionByName, runs).withColumn("artist_id", F.when(F.col("has_blank_artist"), F.lit("")).otherwise(F.col("artist_id")))
    return newest(versions).select(*SONG_COLUMNS)
