"""What is listened to: sessions, the most played songs of each month, and how completely days have come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.timeparts import MS_PER_DAY, utc_date
from playlake.operators.skew import ROWS_PER_SALT, salted_join


def session_listening(plays: DataFrame, catalog: DataFrame, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Plays and seconds listened of each (session, listener), from plays that the catalog knows.

    A resent event (same event_id) counts once, and so does a play that matches
    several records. Null user ids are a group of their own; seconds is null if
    no play of the group has a length.
    """
    known = catalog.select(F.col("artist_name").alias("__artist"), F.col("title").alias("__title")).where(
        F.col("__artist").isNotNull() & F.col("__title").isNotNull()).distinct()
    once = (
        plays.select("event_id", "sessionId", "userId", "length", "artist", "song")
        .where(F.col("artist").isNotNull() & F.col("song").isNotNull()).dropDuplicates(["event_id"]))
    matched = salted_join(once, known, ["artist", "song"], ["__artist", "__title"], "left_semi", rows_per_salt)
    return matched.groupBy(F.col("sessionId").alias("session_id"), F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("plays"), F.sum("length").alias("seconds"))


def top_songs_by_month(stored_songplays: DataFrame, catalog: DataFrame, n: int = 100) -> DataFrame:
    """The n most played songs of each month of the stored fact; songs tied with the last one are all kept.

    Repeated fact rows of one play count once. Each task ranks its own songs
    first and sends on only those that can be among the n.
    """
    plays = (
        stored_songplays.where(F.col("year").isNotNull() & F.col("song_id").isNotNull())
        .select("year", "month", "song_id", "start_time", "user_id", "session_id").distinct()
        .groupBy("year", "month", "song_id").agg(F.count(F.lit(1)).alias("plays")))
    in_month = Window.partitionBy("year", "month").orderBy(F.col("plays").desc())
    top = plays.withColumn("rank", F.rank().over(in_month)).where(F.col("rank") <= n)
    titles = catalog.groupBy("song_id").agg(F.min("title").alias("title"))
    return top.join(titles, "song_id", "left").select("year", "month", "rank", "song_id", "title", "plays")


def day_completeness(plays: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per UTC day with a play: its plays, those that were there when the day ended, and when the last one came in.

    `arrivals` has (event_id, arrived_at); the first arrival of an event counts,
    and copies of an event are one play. Plays that never arrived count in `plays` only.
    """
    once = plays.where("ts IS NOT NULL").groupBy("event_id").agg(F.min("ts").alias("ts"))
    first = arrivals.groupBy("event_id").agg(F.min("arrived_at").alias("arrived_at"))
    day = F.floor(F.col("ts") / MS_PER_DAY)
    in_time = F.unix_micros("arrived_at") < (day + 1) * MS_PER_DAY * 1000
    return once.join(first, "event_id", "left").groupBy(utc_date("ts").alias("day")).agg(
        F.count("*").alias("plays"), F.count_if(in_time).alias("plays_at_midnight"), F.max("arrived_at").alias("complete_at"))
