"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from sigwatch.session import new_run_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, name: str) -> str:
    path, conf = new_run_dir(df.sparkSession, f"llm-{name}"), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return path


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps start from the files, so a lost executor never repeats what
    came before, and Spark knows the table's true size when it picks a join.
    The shuffle files of the write are removed at its end, not when the
    driver next collects garbage, so that steps do not add up on disk.
    """
    return df.sparkSession.read.schema(df.schema).parquet(_write(df, name))


@contextmanager
def briefly_staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``staged``, for a large table that only the steps of one block read; its files are removed after them."""
    spark = df.sparkSession
    path = _write(df, name)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
