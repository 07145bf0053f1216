"""Partitioned Parquet tables with very many small folders.

Reading: when Spark finds partition columns in folder names, its time grows with
the square of the number of folders. `read_folders` lists the files only, and
takes these columns from each row's file path. Opening a file still takes Spark
several times as long as reading the few rows in it, so on a local or mounted
file system tasks list the folders and read their files with Arrow.

Writing, on a local or mounted file system: unless Hadoop's native library is installed, its local file system starts a
`chmod` process for each folder and each file that it makes. For a table with one
folder per artist and year this takes far longer than writing the rows. Here
Spark deals out and sorts the rows, and each task writes its folders' files
with Arrow. The layout is the one that Spark's own writer gives, so the table
is read like any other.
"""

from __future__ import annotations

import os
import re
import shutil
import uuid
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Folder of null and '' values, and the characters that are written as %XX in folder names.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\{\[\]^\x7f]""")

# Rows that a reading task hands on at once.
BATCH_ROWS = 10_000


def local_path(spark: SparkSession, path: str) -> str | None:
    """`path` as a plain path if it lies on the local (or a mounted) file system, else None."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p)
    return p.toUri().getPath() if p.toUri().getScheme() == "file" else None


def read_folders(spark: SparkSession, path: str, schema: T.StructType, parts: Sequence[str]) -> DataFrame:
    """The table at `path` with the columns of `schema`; those of `parts` come from folder names if the files lack them."""
    local = local_path(spark, path)
    return _read_local(spark, local, schema, parts) if local else _read_any(spark, path, schema, parts)


def _read_any(spark: SparkSession, path: str, schema: T.StructType, parts: Sequence[str]) -> DataFrame:
    """`read_folders` with Spark's reader, on any file system."""
    def decoded(text):
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    # The path is URL-encoded, and so are special characters in a folder's name.
    in_folders = {}
    for p in parts:
        value = decoded(decoded(F.regexp_extract("_metadata.file_path", f"(?s).*/{p}=([^/]*)/", 1)))
        value = F.when(~value.isin("", NULL_FOLDER), value).cast(schema[p].dataType)
        in_folders[p] = F.coalesce(F.col(p), value).alias(p)
    rows = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)
    return rows.select(*(in_folders.get(c, F.col(c)) for c in schema.names))


def _read_local(spark: SparkSession, path: str, schema: T.StructType, parts: Sequence[str]) -> DataFrame:
    """`read_folders` with Arrow: tasks list the top folders, and what these hold is dealt out to be read."""
    target = spark.createDataFrame([], schema).toArrow().schema

    # Inner functions, so that workers need not have this library.
    def entries_of(folder: str) -> Iterator[str]:
        """Files and folders in `folder`. Those of unknown values may hold many files, so these are named one by one."""
        with os.scandir(folder) as found:
            for entry in found:
                if entry.name.endswith(f"={NULL_FOLDER}"):
                    yield from entries_of(entry.path)
                elif "=" in entry.name or not entry.name.startswith(("_", ".")):
                    yield entry.path

    def files_of(entry: str) -> Iterator[str]:
        if os.path.isdir(entry):
            for inner in entries_of(entry):
                yield from files_of(inner)
        else:
            yield entry

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top in batch.column(0).to_pylist():
                for some in batched(entries_of(top) if os.path.isdir(top) else [top], BATCH_ROWS):
                    yield pa.record_batch([pa.array(some, pa.string())], ["entry"])

    def merged(found: list[pa.RecordBatch], folders: list[tuple[dict[str, str], int]]) -> Iterator[pa.RecordBatch]:
        table = pa.concat_tables([pa.Table.from_batches([b]) for b in found], promote_options="default")
        columns = []
        for field in target:
            column = table[field.name].cast(field.type) if field.name in table.column_names else pa.nulls(len(table), field.type)
            if field.name in parts:
                values = [v for names, n in folders for v in [names.get(field.name)] * n]
                column = pc.coalesce(column, pa.array(values, pa.string()).cast(field.type))
            columns.append(column)
        yield from pa.table(columns, schema=target).combine_chunks().to_batches()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, folders, rows = [], [], 0
        for file in (f for batch in batches for entry in batch.column(0).to_pylist() for f in files_of(entry)):
            pairs = (name.split("=", 1) for name in file.split("/")[:-1] if "=" in name)
            values = {k: unquote(v) for k, v in pairs if k in parts}
            values = {k: v for k, v in values.items() if v not in ("", NULL_FOLDER)}
            with open(file, "rb") as opened, pq.ParquetFile(opened) as content:
                for batch in content.iter_batches(BATCH_ROWS, use_threads=False):
                    found.append(batch)
                    folders.append((values, len(batch)))
                    rows += len(batch)
                    if rows >= BATCH_ROWS:
                        yield from merged(found, folders)
                        found, folders, rows = [], [], 0
        if found:
            yield from merged(found, folders)

    tops = spark.createDataFrame([(f"{path}/{name}",) for name in os.listdir(path) if "=" in name or not name.startswith(("_", "."))], "top string")
    entries = tops.mapInArrow(list_folders, "entry string")
    return entries.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "entry").mapInArrow(read, schema)


def write_folders(rows: DataFrame, path: str, parts: Sequence[str]) -> None:
    """Replace the table at `path` (a local path) by `rows`, with nested folders for the columns `parts`.

    `rows` must be dealt out so that a folder's rows are in few tasks, as each
    task writes a file of its own. The files are written beside the table, and
    moved into it when all are complete.
    """
    spark, parts = rows.sparkSession, list(parts)
    data = [c for c in rows.columns if c not in parts]
    folders = [F.col(p).cast("string").alias(f"__folder_{p}") for p in parts]
    staged = os.path.join(os.path.dirname(path.rstrip("/")), f".{os.path.basename(path.rstrip('/'))}-{uuid.uuid4().hex}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name, attempt = f"part-{task.partitionId():05d}.snappy.parquet", f".attempt-{task.taskAttemptId()}"
        writer = current = folder = file = None

        def folder_name(column: str, value: str | None) -> str:
            return f"{column}={_ESCAPED.sub(lambda m: f'%{ord(m[0]):02X}', value) if value else NULL_FOLDER}"

        def close() -> None:
            # A repeated attempt replaces the file as a whole.
            if writer is not None:
                writer.close()
                file.close()
                os.replace(f"{folder}/{attempt}", f"{folder}/{name}")

        for batch in batches:
            values = zip(*(batch.column(len(data) + i).to_pylist() for i in range(len(parts))), strict=True)
            content, start = batch.select(data), 0
            for key, same in groupby(values):
                n = sum(1 for _ in same)
                if writer is None or key != current:
                    close()
                    current, folder = key, "/".join([staged, *map(folder_name, parts, key)])
                    os.makedirs(folder, exist_ok=True)
                    file = pa.OSFile(f"{folder}/{attempt}", "wb")
                    writer = pq.ParquetWriter(file, content.schema, compression="snappy", store_schema=False)
                writer.write_batch(content.slice(start, n))
                start += n
        close()
        yield from ()

    os.makedirs(staged)
    try:
        sorted_rows = rows.select(*data, *folders).sortWithinPartitions(*(f"__folder_{p}" for p in parts))
        sorted_rows.mapInArrow(write, "written long").count()
        # Spark's own writer replaces what was there by an empty table.
        empty = spark.createDataFrame([], rows.schema)
        empty.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*parts).parquet(path)
        for name in os.listdir(staged):
            os.replace(f"{staged}/{name}", f"{path}/{name}")
    finally:
        shutil.rmtree(staged)
