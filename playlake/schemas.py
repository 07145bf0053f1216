"""Input and output schemas of the star-schema build.

Inputs are read with explicit schemas (no inference pass over the data), and
stored tables are read back with the table schema, so partition columns come
back with their declared types instead of inferred ones.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The activity log: one row per logged event, field names as the log writes them.
LOG_EVENT = _struct(
    ("event_id", _L), ("artist", _S), ("auth", _S), ("firstName", _S), ("gender", _S),
    ("itemInSession", _L), ("lastName", _S), ("length", _D), ("level", _S), ("location", _S),
    ("method", _S), ("page", _S), ("registration", _D), ("sessionId", _L), ("song", _S),
    ("status", _L), ("ts", _L), ("userAgent", _S), ("userId", _S),
)

# The song catalog: one row per catalog record.
SONG_RECORD = _struct(
    ("song_id", _S), ("num_songs", _L), ("artist_id", _S), ("artist_latitude", _D),
    ("artist_longitude", _D), ("artist_location", _S), ("artist_name", _S), ("title", _S),
    ("duration", _D), ("year", _L),
)

# Raw landing tables: log files as numbered lines, catalog files as whole texts.
LOG_LINE = _struct(("file_path", _S), ("line_no", _L), ("line", _S))
SONG_FILE = _struct(("path", _S), ("modified_at", T.TimestampType()), ("content", _S))

# When each copy of a log event came in.
EVENT_ARRIVAL = _struct(("event_id", _L), ("arrived_at", T.TimestampType()))

INPUTS: dict[str, T.StructType] = {
    "listen_events": LOG_EVENT,
    "song_records": SONG_RECORD,
    "log_lines": LOG_LINE,
    "song_files": SONG_FILE,
    "event_arrivals": EVENT_ARRIVAL,
}

CORRUPT_COLUMN = "corrupt_record"

# Star tables, columns in schema order.
SONGS = _struct(("song_id", _S), ("title", _S), ("artist_id", _S), ("year", _L), ("duration", _D))
ARTISTS = _struct(("artist_id", _S), ("name", _S), ("location", _S), ("latitude", _D), ("longitude", _D))
USERS = _struct(("user_id", _S), ("first_name", _S), ("last_name", _S), ("gender", _S), ("level", _S))
TIME = _struct(
    ("start_time", _S), ("hour", _I), ("day", _I), ("week", _I), ("month", _I), ("year", _I),
    ("weekday", _I),
)
SONGPLAYS = _struct(
    ("songplay_id", _L), ("start_time", T.TimestampType()), ("user_id", _S), ("level", _S),
    ("song_id", _S), ("artist_id", _S), ("session_id", _L), ("location", _S), ("user_agent", _S),
)
# The stored fact carries the calendar month of start_time as partition columns.
SONGPLAYS_STORED = T.StructType(SONGPLAYS.fields + [T.StructField("year", _I), T.StructField("month", _I)])

STAR_TABLES: dict[str, T.StructType] = {
    "songs": SONGS,
    "artists": ARTISTS,
    "users": USERS,
    "time": TIME,
    "songplays": SONGPLAYS,
}

# How each stored table is laid out on disk.
PARTITION_COLUMNS: dict[str, tuple[str, ...]] = {
    "songs": ("year", "artist_id"),
    "artists": (),
    "users": (),
    "time": ("year", "month"),
    "songplays": ("year", "month"),
    "users_keyed": (),
    "artists_keyed": (),
}


def stored_schema(name: str) -> T.StructType:
    """Schema of a stored star table: table columns, then partition columns last."""
    base = {"users_keyed": USERS, "artists_keyed": ARTISTS}.get(name) or STAR_TABLES[name]
    if name == "songplays":
        base = SONGPLAYS_STORED
    parts = PARTITION_COLUMNS[name]
    by_name = {f.name: f for f in base.fields}
    return T.StructType([f for f in base.fields if f.name not in parts] + [by_name[p] for p in parts])


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
