"""Line-delimited JSON scans of the catalog and the log, as they land in storage.

`spark.read.json` splits large files across tasks and parses on the
executors. The schema is explicit by default (no inference pass over the
data); passing `schema=None` infers it instead, which costs a full extra read
and types an all-null column as text. Malformed lines become rows with only
`corrupt_record` set, and nested folders are walked recursively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playlake.schemas import CORRUPT_COLUMN, LOG_EVENT, SONG_RECORD

_DEFAULT = object()


def _scan(spark: SparkSession, path: str | list[str], schema) -> DataFrame:
    reader = (spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
              .option("recursiveFileLookup", "true"))
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())]))
    return reader.json(path)


def scan_song_json(spark: SparkSession, path: str | list[str], schema=_DEFAULT) -> DataFrame:
    """Catalog records from JSON files under `path` (a file, a folder at any depth, or a glob)."""
    return _scan(spark, path, SONG_RECORD if schema is _DEFAULT else schema)


def scan_log_json(spark: SparkSession, path: str | list[str], schema=_DEFAULT) -> DataFrame:
    """Log events from line-delimited JSON files under `path` (a file, a folder at any depth, or a glob)."""
    return _scan(spark, path, LOG_EVENT if schema is _DEFAULT else schema)
