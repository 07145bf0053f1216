"""Stored tables: layout on disk, read-back types, overwrite and run ids."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from playlake.operators import dimensions as dims
from playlake.operators import facts, plays
from playlake import queries as q
from playlake.plans import builds
from playlake.schemas import SONGS, stored_schema
from playlake.sources import lake, local_folders, tables
from tests.conftest import data_dir
from tests.helpers import bag


def test_songs_layout_and_null_partition(spark, scratch):
    # Made-up catalog rows: one with an empty and one with a null artist id.
    rows = [("S1", "A", "AR1", 2001, 1.0), ("S2", "B", "", 0, 2.0), ("S3", "C", None, 0, 3.0)]
    songs = spark.createDataFrame(rows, "song_id string, title string, artist_id string, year bigint, duration double")
    path = os.path.join(scratch, "songs")
    lake.write_songs(songs, path)
    assert sorted(os.listdir(os.path.join(path, "year=0"))) == ["artist_id=__HIVE_DEFAULT_PARTITION__"]
    assert os.path.isdir(os.path.join(path, "year=2001", "artist_id=AR1"))
    back = lake.read_songs(spark, path)
    assert back.schema["year"].dataType.typeName() == "long"
    assert sorted((r.song_id, r.artist_id) for r in back.collect()) == [("S1", "AR1"), ("S2", None), ("S3", None)]


def test_songs_round_trip_with_special_characters(spark, scratch):
    # Made-up artist ids with characters that folder names and URLs treat in their own way.
    ids = ["a/b", "a b", "a+b", "100%", "%41", "a=b", "é\u2028ß", "x:y?#[]{}^", "'\"", "..", "new\nline", None]
    rows = [(f"S{i}", "t", a, None if i % 5 == 4 else 2000 + i % 3, 1.5) for i, a in enumerate(ids)] * 2
    path = os.path.join(scratch, "year=7", "my songs")
    lake.write_songs(spark.createDataFrame(rows, SONGS), path)
    assert bag(lake.read_songs(spark, path).collect()) == bag(rows)
    assert bag(lake.read_songs(spark, path, 2001).collect()) == bag([r for r in rows if r[3] == 2001])
    assert lake.read_songs(spark, path, 1900).count() == 0
    # Spark's own reader finds the same folders.
    assert bag(spark.read.schema(SONGS).parquet(path).select(*SONGS.names).collect()) == bag(rows)
    lake.write_songs(spark.createDataFrame(rows, SONGS), path, ("year",))
    assert bag(lake.read_songs(spark, path).collect()) == bag(rows)


def test_time_to_store_many_artists_follows_their_number(spark, scratch):
    # Made-up catalog of 20,000 artists with one song each: a process for each folder would take about a minute.
    songs = spark.range(20_000).select(
        F.col("id").cast("string").alias("song_id"), F.lit("t").alias("title"), F.concat(F.lit("AR"), "id").alias("artist_id"),
        (F.col("id") % 50).alias("year"), F.lit(1.0).alias("duration"))
    started = time.monotonic()
    lake.write_songs(songs, f"{scratch}/songs")
    assert lake.read_songs(spark, f"{scratch}/songs").agg(F.countDistinct("artist_id")).first()[0] == 20_000
    assert time.monotonic() - started < 25


def test_time_to_read_many_artists_is_far_below_that_of_sparks_reader(spark, scratch):
    # Made-up catalog of 20,000 artists with one song each.
    rows = spark.range(20_000).selectExpr("string(id) song_id", "'t' title", "concat('AR', id) artist_id", "id % 50 year", "1.0D duration")
    lake.write_songs(rows, f"{scratch}/songs")

    def seconds(read):
        started = time.monotonic()
        assert read().count() == 20_000
        return time.monotonic() - started

    spark_s = seconds(lambda: spark.read.schema(SONGS).option("recursiveFileLookup", True).parquet(f"{scratch}/songs"))
    assert seconds(lambda: lake.read_songs(spark, f"{scratch}/songs")) < spark_s / 2


def test_readers_of_stored_songs_agree(spark, scratch):
    # Made-up songs, some with unknown year and artist, whose folder holds several files; other writers' files count too.
    rows = [(f"S{i}", None if i % 7 else "t", None if i % 3 else f"A%{i}+ é", None if i % 2 else i % 5, i / 2) for i in range(300)]
    songs, path = spark.createDataFrame(rows, SONGS), f"{scratch}/songs"
    lake.write_songs(songs, path)
    songs.write.mode("append").partitionBy("year", "artist_id").parquet(path)
    schema = stored_schema("songs")
    for found in local_folders._read_local(spark, path, schema, ("year", "artist_id")), local_folders._read_any(spark, path, schema, ("year", "artist_id")):
        assert found.schema == schema
        assert bag(found.select(*SONGS.names).collect()) == bag(rows * 2)


def test_overwrite_replaces_target(spark, scratch):
    path = os.path.join(scratch, "users")
    df = spark.createDataFrame([("1", "a", "b", "F", "free")], "user_id string, first_name string, "
                               "last_name string, gender string, level string")
    lake.write_users(df, path)
    lake.write_users(df.union(df), path)
    assert lake.read_table(spark, path, "users").count() == 2


def test_songplays_partitions_and_pruning(spark, scratch):
    folder = data_dir("sf0.001")
    p = plays.filter_plays(tables.listen_events(spark, folder))
    fact = facts.fact_songplays(p, tables.song_records(spark, folder))
    path = os.path.join(scratch, "songplays")
    lake.write_songplays(fact, path)
    months = sorted(d for y in os.listdir(path) if y.startswith("year=")
                    for d in [f"{y}/{m}" for m in os.listdir(os.path.join(path, y))])
    assert "year=2024/month=12" in months
    stored = lake.read_table(spark, path, "songplays")
    assert [f.name for f in stored.schema.fields][-2:] == ["year", "month"]
    dec = stored.where((F.col("year") == 2024) & (F.col("month") == 12))
    plan = dec._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    n = dec.count()
    assert n == fact.where(F.col("start_time") < F.lit("2025-01-01 00:00:00").cast("timestamp"))\
        .where(F.col("start_time") >= F.lit("2024-12-01 00:00:00").cast("timestamp")).count()


def test_runs_coexist_and_rerun_replaces(spark, scratch):
    folder = data_dir("sf0.001")
    events, catalog = tables.listen_events(spark, folder), tables.song_records(spark, folder)
    builds.star_build(spark, events, catalog, scratch, "r1")
    first = {r.table_name: r.row_count for r in builds.run_counts(spark, scratch, ["r1"]).collect()}
    builds.star_build(spark, events, catalog, scratch, "r1")
    builds.star_build(spark, events.where(F.col("event_id") < 0), catalog, scratch, "r2")
    counts = {(r.run_id, r.table_name): r.row_count for r in builds.run_counts(spark, scratch, ["r1", "r2"]).collect()}
    assert {t: counts[("r1", t)] for t in first} == first
    assert counts[("r2", "songplays")] == 0 and counts[("r2", "songs")] == first["songs"]
    names = sorted(os.listdir(scratch))
    assert "songplays_table.parquet_r1" in names and "songplays_table.parquet_r2" in names
    # An empty fact still reads back with its schema.
    empty = builds.read_run(spark, scratch, "r2", ("songplays",))["songplays"]
    assert empty.count() == 0 and "songplay_id" in empty.columns


def test_stored_star_equals_in_memory(spark, scratch):
    folder = data_dir("sf0.001")
    events, catalog = tables.listen_events(spark, folder), tables.song_records(spark, folder)
    run = builds.star_build(spark, events, catalog, scratch, "r1")
    t = builds.read_run(spark, scratch, "r1")
    p = plays.filter_plays(events)
    assert bag(t["users"].collect()) == bag(dims.dim_users(p).collect())
    assert bag(lake.read_time(spark, lake.run_table_path(scratch, "time", "r1")).collect()) == bag(
        dims.dim_time(p).collect())
    from playlake import queries as q
    assert run.report.count() == q.listening_report(spark, folder).count()
    ids = t["songplays"].agg(F.countDistinct("songplay_id"), F.count("*")).first()
    assert ids[0] == ids[1]


def test_rewriting_in_a_dynamic_session_leaves_no_old_rows(spark, scratch):
    songs = lambda *ids: spark.createDataFrame([(i, "t", i, 2000 + k, 1.0) for k, i in enumerate(ids)], "song_id string, title string, artist_id string, year long, duration double")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        lake.write_songs(songs("S1", "S2"), f"{scratch}/songs")
        lake.write_songs(songs("S3"), f"{scratch}/songs")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.song_id for r in lake.read_songs(spark, f"{scratch}/songs").collect()] == ["S3"]


def test_snapshot_and_preview(spark):
    folder = data_dir("odd")
    fact = q.fact_songplays(spark, folder).drop("songplay_id").collect()
    snapshot = q.read_run_snapshot(spark, folder)
    assert bag(snapshot.select("start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent").collect()) == bag(fact)
    assert 0 < q.preview_rows(spark, folder).count() <= 20
