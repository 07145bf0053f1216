"""How many listeners artists reach, from stored monthly summaries.

A summary is a HyperLogLog sketch of the listeners of one artist in one month.
Sketches of any months can be merged, so longer spans are answered without
reading plays again. With `LOG_BUCKETS` = 13 the standard error is about 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.timeparts import utc_date

LOG_BUCKETS = 13


def monthly_listeners(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows (artist_id, year, month, listeners_sketch) for the artists and UTC months with a listener.

    Plays are summed up by song first, map-side, so a popular song or a busy
    listener never meets in one task; only sketches are joined with the catalog.
    """
    day = utc_date("ts")
    counted = plays.where("ts IS NOT NULL AND userId != '' AND artist IS NOT NULL AND song IS NOT NULL")
    by_song = counted.groupBy("artist", "song", F.year(day).alias("year"), F.month(day).alias("month")).agg(F.hll_sketch_agg("userId", LOG_BUCKETS).alias("sketch"))
    songs = catalog.where("artist_id IS NOT NULL").select(F.col("artist_name").alias("artist"), F.col("title").alias("song"), "artist_id").distinct()
    return by_song.join(songs, ["artist", "song"]).groupBy("artist_id", "year", "month").agg(F.hll_union_agg("sketch").alias("listeners_sketch"))


def listeners_between(summaries: DataFrame, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """Rows (artist_id, listeners) over all months from `first` to `last`, both (year, month)."""
    month = F.col("year") * 12 + F.col("month")
    span = summaries.where(month.between(first[0] * 12 + first[1], last[0] * 12 + last[1]))
    return span.groupBy("artist_id").agg(F.hll_sketch_estimate(F.hll_union_agg("listeners_sketch")).alias("listeners"))


def artist_reach(summaries: DataFrame) -> DataFrame:
    """Distinct listeners of each artist and month: in that month, and from the first month through it."""
    so_far = Window.partitionBy("artist_id").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = summaries.select("*", F.hll_union_agg("listeners_sketch").over(so_far).alias("merged"))
    return merged.select(
        "artist_id", "year", "month", F.hll_sketch_estimate("listeners_sketch").alias("listeners"), F.hll_sketch_estimate("merged").alias("listeners_so_far"))
