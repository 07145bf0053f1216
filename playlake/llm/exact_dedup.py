"""Exact deduplication that treats frequent texts apart.

Texts are equal when they are identical without ASCII white space. Of equal
texts the one with the most code points stays, then the smallest id.

A Misra-Gries summary (Spark's `freqItems`) names every digest that may hold
0.01% of the rows or more: at most 10,000 of them, whatever the input. Their
winners are counted exactly with map-side combining and broadcast, so rows of
large groups of copies are settled where they are read. What remains has only
groups below 0.01% of the rows and goes through an ordinary shuffle.

Defined results: null text counts as empty, and empty texts equal each other;
null ids come after all others; of rows that repeat both id and text one
stays; an empty table gives an empty result; columns besides id and text are
neither read nor changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.common import WHITE_SPACE, stored

#: Smallest share of the rows for which the summary is certain to name a digest; it names at most 1 / share.
FREQUENT_SHARE = 1e-4


def squeezed(text: Column) -> Column:
    """`text` without ASCII white space; null becomes empty."""
    out = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE:
        out = F.replace(out, F.lit(c), F.lit(""))
    return out


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256."""
    text = F.col(text_col)
    rows = stored(docs.select(
        F.col(id_col).alias("id"),
        F.sha2(squeezed(text), 256).alias("digest"),
        F.char_length(F.coalesce(text, F.lit(""))).alias("chars"),
        F.monotonically_increasing_id().alias("row"),
    ))
    best = F.struct((-F.col("chars")).alias("less"), F.col("id").isNull().alias("unnamed"), "id", "row")
    candidates = rows.stat.freqItems(["digest"], FREQUENT_SHARE).select(F.explode("digest_freqItems").alias("digest"))
    winners = stored(
        rows.join(F.broadcast(candidates), "digest")
        .groupBy("digest").agg(F.min(best).alias("best"), F.count("*").alias("group_size"))
    )
    frequent = rows.join(F.broadcast(winners), "digest")
    same = Window.partitionBy("digest")
    others = (
        rows.join(F.broadcast(winners), "digest", "left_anti")
        .withColumn("best", F.min(best).over(same)).withColumn("group_size", F.count("*").over(same))
    )
    return frequent.unionByName(others).select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that stay, with their columns unchanged."""
    kept = (
        find_exact_duplicates(docs, id_col, text_col).where("kept")
        .select(F.col(id_col).alias("__kept_id"), F.col("text_sha256").alias("__kept_digest"))
    )
    marked = docs.withColumn("__digest", F.sha2(squeezed(F.col(text_col)), 256))
    same = F.col(id_col).eqNullSafe(F.col("__kept_id")) & (F.col("__digest") == F.col("__kept_digest"))
    return marked.join(kept, same, "left_semi").dropDuplicates([id_col, "__digest"]).drop("__digest")
