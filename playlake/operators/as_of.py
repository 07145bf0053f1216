"""What held at a time: as-of joins and histories, one key at a time.

Both need a key's rows in order of time. A key with very many rows (one listener
can write a tenth of the log) is cut into slices of time with about
`ROWS_PER_SALT` rows each, so no task gets all of them. What one slice needs
from those before is a single row, which is carried over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.operators.skew import ROWS_PER_SALT
from playlake.sources.lake import ensure_checkpoint_dir


def _busy_keys(rows: DataFrame, key: str, time: str, rows_per_slice: int) -> DataFrame:
    """Keys with more rows than a task should get: (__key, first time, width of a slice, number of slices).

    There is at most one for every `rows_per_slice` rows, so the result is safe to broadcast.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    spans = rows.groupBy(F.col(key).alias("__key")).agg(F.count("*").alias("rows"), F.min(time).alias("first"), F.max(time).alias("last"))
    slices = F.ceil(F.col("rows") / rows_per_slice)
    busy = spans.where(F.col("rows") > rows_per_slice).select("__key", "first", F.ceil((F.col("last") - F.col("first") + 1) / slices).alias("width"), slices.alias("slices"))
    return F.broadcast(busy.checkpoint())


def _sliced(df: DataFrame, busy: DataFrame, key: str, time: str) -> DataFrame:
    """`df` with the number of its slice of time, which is 0 for all other keys, and how many there are (null for them)."""
    number = F.coalesce(F.floor((F.col(time) - F.col("first")) / F.col("width")), F.lit(0))
    return df.join(busy, F.col(key).eqNullSafe(F.col("__key")), "left").select(*df.columns, number.alias("slice"), "slices")


def as_of_join(rows: DataFrame, states: DataFrame, key: str, time: str, tie: str, rows_per_slice: int = ROWS_PER_SALT) -> DataFrame:
    """`rows` with the columns of the latest row of `states` that has the same key and is no later than the row.

    Both have the columns `key` and `time` (a whole number). Of states of one
    time, that with the greatest `tie` counts. The other columns of `states` are
    added, null where there is no such state, or the row's key or time is null.
    """
    added = [c for c in states.columns if c not in (key, time, tie)]
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    states, placed = states.where(known), rows.where(known)
    busy = _busy_keys(states.select(key, time).union(placed.select(key, time)), key, time, rows_per_slice)
    once = states.groupBy(key, time).agg(F.max_by(F.struct(*added), tie).alias("state"))
    once = _sliced(once, busy, key, time)
    # The last state of a slice also opens the slices after it, up to the next one with a state.
    ends = once.where("slices IS NOT NULL").groupBy(key, "slice", "slices").agg(F.max(time).alias(time), F.max_by("state", time).alias("state"))
    until = F.coalesce(F.lead("slice").over(Window.partitionBy(key).orderBy("slice")), F.col("slices") - 1)
    carried = ends.select(key, time, "state", "slice", until.alias("until")).where("slice < until").select(
        key, time, "state", F.explode(F.sequence(F.col("slice") + 1, F.col("until"))).alias("slice"))
    points = once.select(key, "slice", time, "state").unionByName(carried).select("*", F.lit(0).alias("side"))
    asked = _sliced(placed.select(key, time, F.struct(*rows.columns).alias("row")), busy, key, time).select(key, "slice", time, "row", F.lit(1).alias("side"))
    before = Window.partitionBy(key, "slice").orderBy(time, "side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = points.unionByName(asked, allowMissingColumns=True).select("row", F.last("state", ignorenulls=True).over(before).alias("state"))
    matched = found.where("row IS NOT NULL").select("row.*", *(F.col(f"state.{c}").alias(c) for c in added))
    return matched.unionByName(rows.where(~known), allowMissingColumns=True)


def periods(rows: DataFrame, key: str, time: str, values: list[str], rows_per_slice: int = ROWS_PER_SALT) -> DataFrame:
    """One row per longest run of rows with equal `values`, in order of `time`, for each key.

    `rows` has one row per key and time; null keys are one key, and null equals
    null in values. Returns key, values, valid_from (the run's first time) and
    valid_to (the next run's first time, null for the last).
    """
    sliced = _sliced(rows.select(key, time, F.struct(*values).alias("now")), _busy_keys(rows, key, time, rows_per_slice), key, time)

    def changes(df: DataFrame, *group: str) -> DataFrame:
        in_order = Window.partitionBy(*group).orderBy(time)
        marked = df.select("*", F.lag("now").over(in_order).alias("before"))
        return marked.where(~F.col("now").eqNullSafe(F.col("before"))).drop("before")

    # Few rows are left of each slice: its first one and the changes in it.
    runs = changes(changes(sliced, key, "slice"), key)
    return runs.select(key, "now.*", F.col(time).alias("valid_from"), F.lead(time).over(Window.partitionBy(key).orderBy(time)).alias("valid_to"))
