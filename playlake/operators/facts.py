"""The songplays fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.timeparts import epoch_ms_to_timestamp
from playlake.operators.plays import match_plays_to_catalog
from playlake.operators.skew import ROWS_PER_SALT


def assign_songplay_id(matched: DataFrame, column: str = "songplay_id") -> DataFrame:
    """Add a unique, non-null 64-bit id to every row, exact repeats included.

    The id packs the task's partition index with the row's position in it, so
    it is unique without any shuffle or global ordering. Rows are numbered in
    the order of their columns, so a retried task gives each row the same id
    again, however the rows arrived. Values are not stable across separate
    evaluations, which is why builds store the fact once and read the stored
    ids back.
    """
    return matched.sortWithinPartitions(*matched.columns).select(F.monotonically_increasing_id().alias(column), *matched.columns)


def fact_columns(matched: DataFrame) -> DataFrame:
    """The fact's columns, without the id, of plays with the song_id and artist_id of a record."""
    return matched.select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def songplay_rows(
    plays: DataFrame,
    catalog: DataFrame,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """The fact rows without their id: one per (play, exactly matching catalog record)."""
    matched = match_plays_to_catalog(
        plays, catalog,
        ("ts", "userId", "level", "sessionId", "location", "userAgent"),
        rows_per_salt,
    )
    return fact_columns(matched)


def fact_songplays(
    plays: DataFrame,
    catalog: DataFrame,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """The songplays fact: one row per play and matching record, with a unique songplay_id.

    Columns: songplay_id, start_time (ts as a UTC instant, milliseconds kept),
    user_id, level, song_id, artist_id, session_id, location, user_agent.
    """
    return assign_songplay_id(songplay_rows(plays, catalog, rows_per_salt))


def fact_hot_keys(
    plays: DataFrame,
    catalog: DataFrame,
    column: str,
    rows_per_salt: int = ROWS_PER_SALT,
    per_record: bool = False,
) -> DataFrame:
    """Hot values of the fact's `column` ('song_id' or 'artist_id'), counted without the fact.

    The plays of each (artist, song) pair, combined map-side, are added up for
    the catalog records that they match. With `per_record` the count is
    multiplied by the value's catalog records, which gives the rows of a join
    with a dimension of one row per record. Returns (column, __salts) for all
    values above `rows_per_salt`, as `salted_join` takes them.
    """
    pairs = (
        plays.where(F.col("artist").isNotNull() & F.col("song").isNotNull())
        .groupBy("artist", "song").agg(F.count(F.lit(1)).alias("__plays"))
    )
    records = catalog.where(F.col(column).isNotNull())
    named = records.select(F.col("artist_name").alias("artist"), F.col("title").alias("song"), column)
    per_value = named.join(pairs, ["artist", "song"]).groupBy(column).agg(F.sum("__plays").alias("__rows"))
    if per_record:
        sizes = records.groupBy(column).agg(F.count(F.lit(1)).alias("__records"))
        per_value = per_value.join(sizes, column).select(column, (F.col("__rows") * F.col("__records")).alias("__rows"))
    return per_value.where(F.col("__rows") > rows_per_salt).select(
        column, F.ceil(F.col("__rows") / F.lit(rows_per_salt)).cast("int").alias("__salts"))
