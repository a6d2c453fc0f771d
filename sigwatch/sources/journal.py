"""Rows that repair jobs add to a stored table, run by run.

A run writes its rows into a folder of its own and then notes the run as
finished with one small file.  Rows of a run that was interrupted are never
read, so a rerun starts from what earlier runs completed and adds only what
is still missing.  One run at a time may write to a journal.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigwatch.session import CHECKPOINT_CONF, work_dir
from sigwatch.sources.sinks import table_exists


@dataclass(frozen=True)
class LoadJournal:
    """The rows added to one stored table; ``schema`` is their DDL."""

    root: str
    schema: str

    def _rows(self, spark: SparkSession, runs: list[str]) -> DataFrame:
        if not runs:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(f"{self.schema}, run string").parquet(os.path.join(self.root, "rows"))
        return rows.where(F.col("run").isin(runs)).drop("run")

    def added(self, spark: SparkSession) -> DataFrame:
        """The rows of all finished runs."""
        finished = os.path.join(self.root, "finished")
        if not table_exists(spark, finished):
            return self._rows(spark, [])
        return self._rows(spark, [r["run"] for r in spark.read.schema("run string").parquet(finished).collect()])

    def add(self, rows: DataFrame) -> DataFrame:
        """Adds ``rows`` as one run and returns them as stored."""
        spark, run = rows.sparkSession, uuid.uuid4().hex
        path = os.path.join(self.root, "rows")
        rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(path)
        spark.range(0, 1, 1, 1).select(F.lit(run).alias("run")).write.mode("append").parquet(
            os.path.join(self.root, "finished"))
        return self._rows(spark, [run])


def files_version(table: DataFrame) -> str:
    """Name of a file table's present content: new, changed or removed files give another name."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    digest, files = table.select(file.alias("file")).distinct().agg(F.bit_xor("file"), F.count(F.lit(1))).first()
    return f"{(digest or 0) & 0xFFFFFFFFFFFFFFFF:016x}-{files}"


def journal_for(table: DataFrame, job: str, schema: str) -> LoadJournal:
    """The journal of ``job`` for the present content of a file table, in the work folder.

    It lasts where the session names a shared folder; other local sessions
    each start with an empty one.
    """
    spark = table.sparkSession
    owner = "shared" if spark.conf.get(CHECKPOINT_CONF, None) else spark.sparkContext.applicationId
    return LoadJournal(os.path.join(work_dir(spark), "journals", owner, job, files_version(table)), schema)
