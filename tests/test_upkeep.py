"""Merging catalog files into stored songs, and erasing listeners from a stored star, also after a stop."""

from __future__ import annotations

import datetime
import json

import pytest

from playlake.plans import song_merges
from playlake.plans.reports import table_counts
from playlake.sources import lake, tables
from tests.conftest import data_dir
from tests.helpers import bag


def song_file(spark, *files):
    rows = [(path, datetime.datetime(2025, 1, day), content if isinstance(content, str) else json.dumps(content)) for path, day, content in files]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, content string")


def test_merges_in_any_order_and_again(spark, scratch):
    catalog = spark.createDataFrame(
        [("S1", "One", "AR1", 1999, 1.0), ("S1", None, "AR1", 2000, 2.0), ("S2", "Two", "", 0, 3.0), ("S3", "Three", None, None, None)],
        "song_id string, title string, artist_id string, year long, duration double")
    song_merges.store_catalog_songs(catalog, scratch, "base")
    earlier = song_file(spark, ("a", 5, {"song_id": "S1", "title": "Old", "artist_id": "AR1", "year": 1}), ("z", 1, {"song_id": "S4", "title": "Four"}), ("b", 2, "{cut off"))
    later = song_file(
        spark, ("a", 6, {"song_id": "S1", "artist_id": "AR9", "year": 2}), ("c", 6, {"song_id": "S1", "title": "New", "artist_id": ""}),
        ("y", 1, {"song_id": "S4", "title": "Not four"}), ("n", 9, {"title": "No id"}), ("e", 1, {"song_id": "", "title": "Empty id"}))
    want = [("S1", "New", "", None, None), ("S2", "Two", "", 0, 3.0), ("S3", "Three", None, None, None), ("S4", "Four", None, None, None), ("", "Empty id", None, None, None)]
    for runs in (("later", later), ("earlier", earlier)), (("earlier", earlier), ("later", later)):
        for merge_id, files in runs:
            song_merges.merge_song_files(files, scratch, merge_id)
        assert bag(song_merges.current_songs(spark, scratch, ["base", *[r for r, _ in runs]]).collect()) == bag(want)
    rejected = [r.path for run in ("earlier", "later") for r in spark.read.parquet(lake.run_table_path(scratch, "rejected_song_files", run)).collect()]
    assert sorted(rejected) == ["b", "n"]


@pytest.fixture(scope="module")
def inputs(spark):
    return tables.listen_events(spark, data_dir("sf0.001")), tables.song_records(spark, data_dir("sf0.001")).limit(60).checkpoint()
