"""Checks of a star's keys: what its dimensions repeat or lack, and what that does to joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.plans.reports import time_with_instant

DIMENSION_KEYS = {"users": "user_id", "songs": "song_id", "artists": "artist_id", "time": "start_time"}


def star_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per dimension: its rows, null and repeated keys, and the fact rows that a join drops or multiplies.

    `tables` has the five star tables by name. The rows of the fact and of each
    dimension are counted by key and the counts added up, so no fact row is
    joined and a hot key costs one row per task.
    """
    instant = lambda c: F.unix_micros(c).cast("string")
    fact_keys = F.explode(F.array(*(
        F.struct(F.lit(name).alias("table_name"), (instant(F.col(key)) if name == "time" else F.col(key)).alias("key"))
        for name, key in DIMENSION_KEYS.items())))
    uses = tables["songplays"].select(*DIMENSION_KEYS.values()).select(fact_keys.alias("k")).select(
        "k.table_name", "k.key", F.lit(0).alias("row"), F.lit(1).alias("play"))
    rows = []
    for name, key in DIMENSION_KEYS.items():
        dim = time_with_instant(tables[name]).select(instant(F.col("__instant")).alias("key")) if name == "time" else tables[name].select(F.col(key).alias("key"))
        rows.append(dim.select(F.lit(name).alias("table_name"), "key", F.lit(1).alias("row"), F.lit(0).alias("play")))
    by_key = reduce(DataFrame.union, rows, uses).groupBy("table_name", "key").agg(F.sum("row").alias("n"), F.sum("play").alias("plays"))
    null, n, plays = F.col("key").isNull(), F.col("n"), F.col("plays")
    total = lambda condition, value: F.sum(F.when(condition, value).otherwise(0))
    found = by_key.groupBy("table_name").agg(
        F.sum("n").alias("row_count"), total(null, n).alias("null_keys"), total(~null & (n > 1), 1).cast("long").alias("repeated_keys"),
        total(null | (n == 0), plays).alias("dropped_plays"), total(~null & (n > 1), plays).alias("multiplied_plays"))
    names = found.sparkSession.createDataFrame([(x,) for x in DIMENSION_KEYS], "table_name string")
    return names.join(found, "table_name", "left").na.fill(0)
