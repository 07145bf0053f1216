"""Skew-aware equi-joins.

Listening data is heavily skewed: a few popular songs take a large share of
all plays and one listener can write a tenth of the log. A plain shuffle join
sends every row of a key to one task, so a hot key would make one task
process a third of the data.

`salted_join` finds all keys of the large side with more rows than one task
should handle, by a map-side combined count. (N rows have at most
N / `ROWS_PER_SALT` such keys, so the result is safe to broadcast.) It spreads
each hot key's rows over several salt buckets in proportion to its row count,
and replicates only the small side's rows of those keys once per bucket. Cold keys keep a single bucket, so the
small side is not multiplied. Each bucket carries about `ROWS_PER_SALT` rows
of the large side, so the replicated small-side rows add little unless a key
has a comparable number of small-side rows, in which case the join output
itself is that large. Adaptive query execution stays on as a second
line of defence for keys just below the cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.sources.lake import ensure_checkpoint_dir

# Rows of one key that a single join task should handle.
ROWS_PER_SALT = 2_000_000

# Columns that say nothing about a row's content.
SURROGATE_IDS = ("songplay_id",)

_SALTS = "__salts"
_SALT = "__salt"


def hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Keys of `df` with more than `rows_per_salt` rows.

    Returns the key columns plus `__salts`, the number of buckets to spread the
    key over. Counting is combined map-side, so only one row per key and task
    is shuffled.
    """
    counts = (
        df.where(_all_not_null(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__rows"))
    )
    return counts.where(F.col("__rows") > rows_per_salt).select(
        *keys, F.ceil(F.col("__rows") / F.lit(rows_per_salt)).cast("int").alias(_SALTS)
    )


def _all_not_null(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def salted_join(
    big: DataFrame,
    small: DataFrame,
    big_keys: Sequence[str],
    small_keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Equi-join `big` with `small` on `big_keys[i] == small_keys[i]`, null keys never matching.

    `how` is 'inner', 'left_semi' or 'left_anti'. The result has the columns of
    `big` followed (for inner joins) by those of `small`; key columns of both
    sides are kept, so the key names of the two sides must differ.

    `hot` may give the hot keys (as `hot_keys` returns them) when a cheaper
    input than `big` tells which keys are hot; by default they are counted on
    `big`. The salting only balances work, so an estimate is enough.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    # The hot-key table (at most one row per `rows_per_salt` rows) is computed once and
    # stored in the session's checkpoint folder, so both sides of the join
    # broadcast the same rows and the large side is counted only once.
    ensure_checkpoint_dir(big.sparkSession)
    if hot is None:
        hot = hot_keys(big, big_keys, rows_per_salt)
    hot = F.broadcast(hot.checkpoint(eager=True))

    # Each hot row of the big side goes to one bucket, chosen from its content
    # so that a retried task puts it in the same bucket again. Surrogate ids
    # are given out by position and are no part of the content.
    big_cols = big.columns
    content = [c for c in big_cols if c not in SURROGATE_IDS]
    big_salted = (
        big.join(hot, list(big_keys), "left")
        .withColumn(
            _SALT,
            F.when(F.col(_SALTS).isNull(), F.lit(0)).otherwise(
                F.pmod(F.xxhash64(*[F.col(c) for c in content]), F.col(_SALTS)).cast("int")
            ),
        )
        .select(*big_cols, _SALT)
    )
    small_cols = small.columns
    on_small = F.lit(True)
    for b, s in zip(big_keys, small_keys):
        on_small = on_small & (small[s] == hot[b])
    small_salted = small.join(hot, on_small, "left").select(
        *[small[c] for c in small_cols],
        F.explode(F.sequence(F.lit(0), F.coalesce(hot[_SALTS], F.lit(1)) - 1)).alias("__salt_r"),
    )
    cond = F.col(_SALT) == F.col("__salt_r")
    for b, s in zip(big_keys, small_keys):
        cond = cond & (big_salted[b] == small_salted[s])
    joined = big_salted.join(small_salted, cond, how)
    out = big_cols + (small_cols if how == "inner" else [])
    return joined.select(*out)
