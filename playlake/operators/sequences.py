"""Songs that are often played in the same order within a session."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.skew import ROWS_PER_SALT, salted_join

#: A sequence is listed if it occurs in at least this percentage of all sessions.
MIN_PERCENT = 5

_ANY_LENGTH = 2**31 - 1


def songs_of_plays(plays: DataFrame, catalog: DataFrame, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Plays with a `song_id` column: the smallest id among the records with exactly their artist and title.

    Plays that no record matches are left out.
    """
    named = catalog.where("artist_name IS NOT NULL AND title IS NOT NULL")
    songs = named.groupBy(F.col("artist_name").alias("__artist"), F.col("title").alias("__title")).agg(F.min("song_id").alias("song_id"))
    return salted_join(plays, songs, ["artist", "song"], ["__artist", "__title"], rows_per_salt=rows_per_salt).drop("__artist", "__title")


def song_sequences(plays: DataFrame, catalog: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Rows (songs, sessions): sequences of two or more songs that occur in at least `min_percent` of all sessions.

    A session is a distinct (sessionId, userId), with null as a user of its own.
    A sequence occurs in it if its songs were played in that order; other plays
    may lie between. Resent events count once, and plays without a time don't count.

    Songs that are too rare to be part of any such sequence are left out before
    sessions are put together. A session's other plays make one row.
    """
    once = plays.where("ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL").select(
        "event_id", "sessionId", "userId", "ts", "itemInSession", "artist", "song").dropDuplicates(["event_id"])
    known = songs_of_plays(once, catalog).drop("artist", "song").checkpoint()
    session = ["sessionId", "userId"]
    heard = known.select(*session, "song_id").distinct()
    total = known.select(*session).distinct().count()
    is_frequent = F.col("sessions") * 100 >= total * min_percent
    # Their number is at most 100 / min_percent times the mean number of songs in a session.
    frequent = heard.groupBy("song_id").agg(F.count("*").alias("sessions")).where(is_frequent).select("song_id")
    play = F.struct("ts", "itemInSession", "event_id", "song_id")
    in_order = known.join(frequent, "song_id", "left_semi").groupBy(*session).agg(F.sort_array(F.collect_list(play)).alias("plays"))
    sequences = in_order.select(F.transform("plays", lambda p: F.array(p["song_id"])).alias("sequence")).checkpoint()
    # The share refers to the sessions given here; half a session less keeps rounding from losing a sequence.
    given = sequences.count()
    share = max(total * min_percent / 100 - 0.5, 0) / given if given else 1.0
    found = PrefixSpan(minSupport=min(share, 1.0), maxPatternLength=_ANY_LENGTH).findFrequentSequentialPatterns(sequences)
    return found.where(F.size("sequence") > 1).select(F.flatten("sequence").alias("songs"), F.col("freq").alias("sessions")).where(is_frequent)
