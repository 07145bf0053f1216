"""Song plays: selecting them from the log and matching them to the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.skew import ROWS_PER_SALT, salted_join

# The page value the log writes for a song play; the match is exact.
PLAY_PAGE = "NextSong"

# Play columns kept on a matched pair.
MATCH_PLAY_COLUMNS = (
    "event_id", "ts", "userId", "level", "sessionId", "location", "userAgent", "artist", "song",
)


def filter_plays(events: DataFrame) -> DataFrame:
    """Events whose page is exactly 'NextSong' (case and spaces count, null page is not a play).

    Repeated rows stay repeated. The predicate is pushed into the Parquet scan.
    """
    return events.where(F.col("page") == F.lit(PLAY_PAGE))


def _catalog_keys(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        F.col("artist_name").alias("__artist_name"), F.col("title").alias("__title"),
        "song_id", "artist_id",
    ).where(F.col("__artist_name").isNotNull() & F.col("__title").isNotNull())


def match_plays_to_catalog(
    plays: DataFrame,
    catalog: DataFrame,
    play_columns: tuple[str, ...] = MATCH_PLAY_COLUMNS,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """One row per (play, catalog record) with artist = artist_name and song = title exactly.

    Nulls never match, a play matching k records gives k rows and unmatched
    plays give none; duration and length are not compared. Output: the play's
    `play_columns` followed by the record's song_id and artist_id. Popular
    (artist, song) pairs are salted so that no task receives all their plays.
    """
    cols = list(dict.fromkeys(list(play_columns) + ["artist", "song"]))
    p = plays.select(*cols).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
    joined = salted_join(
        p, _catalog_keys(catalog), ["artist", "song"], ["__artist_name", "__title"], "inner",
        rows_per_salt,
    )
    return joined.select(*play_columns, "song_id", "artist_id")


def unmatched_plays(
    plays: DataFrame,
    catalog: DataFrame,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Plays that no catalog record matches exactly; plays with a null artist or song included.

    Together with the matched plays this covers every play once. The catalog
    side is reduced to its distinct (artist_name, title) pairs before the
    anti join, combining duplicates map-side.
    """
    keys = (
        catalog.select(F.col("artist_name").alias("__artist_name"), F.col("title").alias("__title"))
        .where(F.col("__artist_name").isNotNull() & F.col("__title").isNotNull())
        .distinct()
    )
    named = F.col("artist").isNotNull() & F.col("song").isNotNull()
    unmatched = salted_join(
        plays.where(named), keys, ["artist", "song"], ["__artist_name", "__title"], "left_anti", rows_per_salt,
    )
    # Plays without a full name need no join, which would gather them in one task.
    return unmatched.unionByName(plays.where(~named))


def ambiguous_play_matches(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """(artist, song) pairs of plays that match two or more catalog records.

    records counts the matching catalog rows (repeats included), song_ids their
    distinct non-null song ids and plays the plays with that pair. Both sides
    are aggregated to one row per pair before they meet, so the join is
    between two small per-key tables and hot pairs cost nothing extra.
    """
    multi = (
        catalog.where(F.col("artist_name").isNotNull() & F.col("title").isNotNull())
        .groupBy(F.col("artist_name").alias("artist"), F.col("title").alias("song"))
        .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("song_id").alias("song_ids"))
        .where(F.col("records") >= 2)
    )
    play_counts = (
        plays.where(F.col("artist").isNotNull() & F.col("song").isNotNull())
        .groupBy("artist", "song")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return multi.join(play_counts, ["artist", "song"], "inner").select(
        "artist", "song", "records", "song_ids", "plays"
    )


def plays_by_hour(songplays: DataFrame) -> DataFrame:
    """Count fact rows per UTC hour of day and level (rows with a null start_time are left out).

    A map-side combined aggregation: at most 24 x levels rows per task are shuffled.
    """
    from playlake.functions.timeparts import utc_hour

    return (
        songplays.where(F.col("start_time").isNotNull())
        .groupBy(utc_hour(F.unix_millis(F.col("start_time"))).alias("hour"), "level")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def level_switchers(plays: DataFrame) -> DataFrame:
    """Listeners with plays on both levels: first play time on each level and play counts per level.

    One aggregation per listener, combined map-side, so a very active listener
    costs one partial row per task.
    """
    ts = F.timestamp_millis(F.col("ts"))
    free, paid = F.col("level") == F.lit("free"), F.col("level") == F.lit("paid")
    per_user = plays.where(F.col("userId").isNotNull()).groupBy(F.col("userId").alias("user_id")).agg(
        F.min(F.when(free, ts)).alias("first_free"),
        F.min(F.when(paid, ts)).alias("first_paid"),
        F.count(F.when(free, F.lit(1))).alias("free_plays"),
        F.count(F.when(paid, F.lit(1))).alias("paid_plays"),
    )
    return per_user.where((F.col("free_plays") > 0) & (F.col("paid_plays") > 0))
