"""Reading the landed input tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.schemas import INPUTS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table (`listen_events`, `song_records`, `log_lines`, `song_files`, `event_arrivals`).

    The explicit schema skips inference; Catalyst still prunes unused columns
    and pushes filters into the Parquet scan.
    """
    return spark.read.schema(INPUTS[name]).parquet(table_path(folder, name))


def listen_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "listen_events")


def song_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "song_records")


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "log_lines")


def song_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "song_files")


def event_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "event_arrivals")
