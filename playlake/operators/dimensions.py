"""Dimension tables of the star schema.

`dim_songs`, `dim_artists` and `dim_users` keep one row per catalog record
or per distinct user tuple, as the stored star tables do. The `*_keyed` variants give exactly one row per key, which is what a
star schema needs so that joins do not multiply fact rows.

Per-key choices are made with `min` over a struct instead of a window: the
aggregate is combined map-side, so a listener with a tenth of all plays costs
one partial row per task rather than one task holding all of their plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.timeparts import calendar_columns, epoch_ms_to_datetime


def dim_songs(catalog: DataFrame) -> DataFrame:
    """One row per catalog record: song_id, title, artist_id, year, duration (no de-duplication)."""
    return catalog.select("song_id", "title", "artist_id", "year", "duration")


def dim_artists(catalog: DataFrame) -> DataFrame:
    """One row per catalog record with the artist's attributes (an artist repeats per record)."""
    return catalog.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def dim_users(plays: DataFrame) -> DataFrame:
    """Distinct (user_id, first_name, last_name, gender, level) tuples among plays, nulls equal."""
    return plays.select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    ).distinct()


def time_rows_from_seconds(seconds: DataFrame, column: str = "second") -> DataFrame:
    """Time dimension rows for a column of distinct epoch seconds."""
    ms = F.col(column) * F.lit(1000)
    parts = calendar_columns(ms)
    return seconds.select(epoch_ms_to_datetime(ms).alias("start_time"), *[c.alias(n) for n, c in parts.items()])


def play_seconds(plays: DataFrame) -> DataFrame:
    """Distinct epoch seconds in which a play happened (plays with null ts give none)."""
    return (
        plays.where(F.col("ts").isNotNull())
        .select(F.floor(F.col("ts") / F.lit(1000)).alias("second"))
        .distinct()
    )


def dim_time(plays: DataFrame) -> DataFrame:
    """One row per distinct UTC second with a play, with its calendar parts.

    Seconds are de-duplicated as longs first, so the shuffle carries one long
    per distinct second and task; text and calendar parts are derived after.
    """
    return time_rows_from_seconds(play_seconds(plays))


def dim_artists_keyed(catalog: DataFrame) -> DataFrame:
    """Exactly one row per artist_id (null is one group), from its record with the lowest song_id.

    Ties on song_id go to the smallest (name, location, latitude, longitude),
    ascending with nulls first, which is the struct order `min` uses.
    """
    best = F.min(
        F.struct(
            F.col("song_id"), F.col("artist_name"), F.col("artist_location"),
            F.col("artist_latitude"), F.col("artist_longitude"),
        )
    ).alias("r")
    return catalog.groupBy("artist_id").agg(best).select(
        "artist_id",
        F.col("r.artist_name").alias("name"),
        F.col("r.artist_location").alias("location"),
        F.col("r.artist_latitude").alias("latitude"),
        F.col("r.artist_longitude").alias("longitude"),
    )


def _descending_nulls_last(c: str) -> list:
    # Ascending order of (is null, bitwise not) is descending order of the value
    # with nulls after every value; bitwise not cannot overflow.
    return [F.col(c).isNull(), F.bitwise_not(F.col(c))]


def latest_play_per_user(plays: DataFrame) -> DataFrame:
    """For each userId (null is one group), the attributes of its latest play.

    Latest is by ts, then sessionId, then itemInSession, each descending with
    nulls lowest; remaining ties go to the smallest (firstName, lastName,
    gender, level), nulls first.
    """
    order = (
        _descending_nulls_last("ts") + _descending_nulls_last("sessionId")
        + _descending_nulls_last("itemInSession")
    )
    fields = [o.alias(f"k{i}") for i, o in enumerate(order)] + [
        F.col("firstName"), F.col("lastName"), F.col("gender"), F.col("level"),
    ]
    return plays.groupBy("userId").agg(F.min(F.struct(*fields)).alias("r"))


def dim_users_keyed(plays: DataFrame) -> DataFrame:
    """Exactly one row per listener, with the attributes of the listener's latest play."""
    return latest_play_per_user(plays).select(
        F.col("userId").alias("user_id"),
        F.col("r.firstName").alias("first_name"),
        F.col("r.lastName").alias("last_name"),
        F.col("r.gender").alias("gender"),
        F.col("r.level").alias("level"),
    )
