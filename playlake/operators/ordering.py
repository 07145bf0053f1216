"""Ordered presentations of the star tables, top-k and previews.

A Parquet read promises no order, so builders never sort before storing;
these functions sort on request. Each sort adds the remaining columns as tie-breakers: the
order is then total, and the range partitioner can split a run of equal
leading keys (such as one very active listener) over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _asc(cols):
    return [F.col(c).asc_nulls_first() for c in cols]


def sort_songs(songs: DataFrame) -> DataFrame:
    """Songs by song_id ascending (binary order, nulls first)."""
    return songs.orderBy(*_asc(["song_id", "artist_id", "title", "year", "duration"]))


def sort_artists(artists: DataFrame) -> DataFrame:
    """Artists by artist_id descending (binary order, nulls last)."""
    return artists.orderBy(
        F.col("artist_id").desc_nulls_last(), *_asc(["name", "location", "latitude", "longitude"])
    )


def sort_users(users: DataFrame) -> DataFrame:
    """Users by last_name ascending (code point order, case-sensitive, nulls first)."""
    return users.orderBy(*_asc(["last_name", "user_id", "first_name", "gender", "level"]))


def sort_time(time: DataFrame) -> DataFrame:
    """Time rows in chronological order of their 'yyyy-MM-dd HH:mm:ss' key."""
    return time.orderBy(F.col("start_time").asc_nulls_first())


def sort_songplays(songplays: DataFrame) -> DataFrame:
    """Fact rows by user_id as text ('10' before '2'), then session_id, both ascending, nulls first."""
    return songplays.orderBy(*_asc(["user_id", "session_id", "start_time", "songplay_id"]))


def earliest_plays(songplays: DataFrame, n: int = 100) -> DataFrame:
    """The first n fact rows by start_time ascending, null start_time first.

    Planned as a distributed top-k (each task keeps n rows), not a full sort.
    """
    return songplays.orderBy(
        F.col("start_time").asc_nulls_first(), F.col("songplay_id").asc_nulls_first()
    ).limit(n)


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """At most n rows of a table, in no defined order; no row more often than it occurs."""
    return df.limit(n)
