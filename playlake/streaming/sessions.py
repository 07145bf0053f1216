"""Listening sessions that are followed live, while late plays still change them.

The clock is the time at which plays arrive, not the time that players report,
so a player with a wrong clock can't close the sessions of others. Plays of a
session are kept as state until no play that counts can change them any more.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from playlake.operators.plays import filter_plays

#: A play that comes later than this after the one before starts a new part of its session.
PAUSE_MS = 30 * 60 * 1000

#: A play that arrives later than this after it happened doesn't count.
LATE_MS = 24 * 60 * 60 * 1000

#: How far the order in which plays are read may differ from that in which they arrived.
DISORDER = "6 hours"

_PARTS = "session_id long, user_id string, started_ms long, last_ms long, plays long, is_final boolean"
_STATE = "event_ids array<long>, times array<long>"
_STORED = "session_id long, user_id string, started_at timestamp, last_play_at timestamp, plays long, is_final boolean, batch long"


def is_too_late() -> Column:
    """Whether a play arrived too late to count; one without a time of arrival did not."""
    return F.coalesce(F.unix_micros("arrived_at") > (F.col("ts") + LATE_MS) * 1000, F.lit(False))


def split_at_pauses(plays: Iterable[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """(time, event id) pairs in order of time, split wherever one comes more than a pause after the one before."""
    parts: list[list[tuple[int, int]]] = []
    for play in sorted(plays):
        if parts and play[0] - parts[-1][-1][0] <= PAUSE_MS:
            parts[-1].append(play)
        else:
            parts.append([play])
    return parts


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add new plays to a session's state; gives all its parts that were not final before."""
    now = state.getCurrentWatermarkMs()
    known = dict(zip(*state.get, strict=True)) if state.exists else {}
    for batch in batches:
        for event, ts in zip(batch["event_id"].tolist(), batch["ts"].tolist(), strict=True):
            known.setdefault(event, ts)
    parts = split_at_pauses((ts, event) for event, ts in known.items())
    # A play within a pause of the part's last one would now arrive too late.
    final = [part[-1][0] + PAUSE_MS + LATE_MS < now for part in parts]
    still_open = [part for part, done in zip(parts, final, strict=True) if not done]
    if still_open:
        state.update(([e for part in still_open for _, e in part], [t for part in still_open for t, _ in part]))
        state.setTimeoutTimestamp(min(part[-1][0] for part in still_open) + PAUSE_MS + LATE_MS + 1)
    else:
        state.remove()
    session, user = key
    rows = [(session, user, part[0][0], part[-1][0], len(part), done) for part, done in zip(parts, final, strict=True)]
    yield pd.DataFrame(rows, columns=["session_id", "user_id", "started_ms", "last_ms", "plays", "is_final"])


def live_sessions_stream(events: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the parts of listening sessions current; `read_live_sessions` reads them.

    `events` are log events with `arrived_at`, the time at which they came in.
    Plays of a (sessionId, userId) are split at pauses; a late play can join two
    parts. Resent events count once. A batch stores the sessions that changed
    in a folder of its own, which a repeated batch replaces.
    """
    plays = filter_plays(events).where(F.col("ts").isNotNull() & ~is_too_late()).withWatermark("arrived_at", DISORDER)
    parts = plays.select("sessionId", "userId", "event_id", "ts", "arrived_at").groupBy("sessionId", "userId").applyInPandasWithState(
        _follow, _PARTS, _STATE, "update", GroupStateTimeout.EventTimeTimeout)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "session_id", "user_id", F.timestamp_millis("started_ms").alias("started_at"), F.timestamp_millis("last_ms").alias("last_play_at"),
            "plays", "is_final", F.lit(batch_id).cast("long").alias("batch"))
        rows.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/part={batch_id}")

    writer = parts.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def late_plays_stream(events: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store the plays that arrived too late to count in a session, as they are."""
    late = filter_plays(events).where(F.col("ts").isNotNull() & is_too_late())
    writer = late.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_live_sessions(spark: SparkSession, sink: str) -> DataFrame:
    """The parts of all sessions as they stand: final ones, and those that the session's last batch stored."""
    stored = spark.read.schema(_STORED).parquet(sink)
    last = stored.groupBy(F.col("session_id").alias("s"), F.col("user_id").alias("u")).agg(F.max("batch").alias("last_batch"))
    same = (F.col("session_id") == F.col("s")) & F.col("user_id").eqNullSafe(F.col("u"))
    return stored.join(last, same).where("is_final OR batch = last_batch").select("session_id", "user_id", "started_at", "last_play_at", "plays")
