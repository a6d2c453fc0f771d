"""Readers for the tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sigwatch.schemas import SIGNAL_SCHEMA


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of ``folder`` by name; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_signals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "problem_signals")


def read_messages(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A dump of a topic, with the columns a Kafka source gives."""
    return read_table(spark, folder, table)


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file-name filter for a file stream over ``path``.

    A file stream source watches a folder; a single file is read as its
    folder filtered to that file name.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return p.getParent().toString(), p.getName()
    return path, None


def file_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, options: dict[str, str] | None = None) -> DataFrame:
    folder, name = stream_location(spark, path)
    reader = spark.readStream.format(fmt).schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(folder)


def read_signals_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, path, SIGNAL_SCHEMA, max_files_per_trigger=max_files_per_trigger)
