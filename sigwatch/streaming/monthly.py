"""Archive of review signals that stays cheap to read: small appends, rewritten by month.

The stream appends one small folder per micro-batch.  A rewrite copies the
appends since the last one into few files by business month and then notes,
in one small file, which appends it covers.  Readers take the months and the
appends after them, so they see each signal once at every moment, also while
the stream goes on or when a rewrite is interrupted.  Superseded folders are
left in place for the owner of the archive to remove by age.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sigwatch.functions.times import business_month
from sigwatch.sources.sinks import names_under
from sigwatch.sources.topics import TopicSource
from sigwatch.streaming.archive import ARCHIVE_SCHEMA, ARCHIVE_TRIGGER, archive_rows
from sigwatch.streaming.common import Trigger, sub

# Batches whose folders lie together, so that readers skip covered ones without listing them
BATCHES_A_BLOCK = 1000


@dataclass(frozen=True)
class MonthlyArchive:
    root: str

    @property
    def appends(self) -> str:
        return sub(self.root, "appends")

    @property
    def months(self) -> str:
        return sub(self.root, "months")

    @property
    def rewrites(self) -> str:
        return sub(self.root, "rewrites")

    @property
    def checkpoint(self) -> str:
        return sub(self.root, "checkpoint")


def start_monthly_archive(spark: SparkSession, source: TopicSource, archive: MonthlyArchive,
                          trigger: Trigger = ARCHIVE_TRIGGER) -> StreamingQuery:
    """Appends every message of the review topic; a replayed batch replaces its own folder."""

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = archive_rows(batch).withColumns({
            "block": F.lit(batch_id // BATCHES_A_BLOCK), "batch_id": F.lit(batch_id).cast("bigint")})
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("block", "batch_id").parquet(archive.appends))

    writer = source.read_stream(spark).writeStream.foreachBatch(append).option("checkpointLocation", archive.checkpoint)
    return trigger.apply(writer).start()


def _read(spark: SparkSession, base: str, folders: list[str], schema: str) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(*[sub(base, f) for f in folders])


def _appends_after(spark: SparkSession, archive: MonthlyArchive, last_batch: int) -> DataFrame:
    blocks = [f for f in names_under(spark, archive.appends)
              if f.startswith("block=") and int(f[len("block="):]) >= (last_batch + 1) // BATCHES_A_BLOCK]
    rows = _read(spark, archive.appends, blocks, f"{ARCHIVE_SCHEMA}, block int, batch_id bigint")
    return rows.where(F.col("batch_id") > last_batch).drop("block")


def _state(spark: SparkSession, archive: MonthlyArchive) -> tuple[list[str], int]:
    """Folders of the months in force, and the last batch they cover."""
    if not names_under(spark, archive.rewrites):
        return [], -1
    latest = spark.read.parquet(archive.rewrites).orderBy(F.desc("number")).first()
    return list(latest["folders"]), latest["last_batch"]


def _note(spark: SparkSession, archive: MonthlyArchive, folders: list[str], last_batch: int) -> None:
    """Puts a finished rewrite in force with one small file."""
    number = spark.read.parquet(archive.rewrites).count() if names_under(spark, archive.rewrites) else 0
    spark.range(number, number + 1, 1, 1).select(
        F.col("id").alias("number"), F.array(*[F.lit(f) for f in folders]).alias("folders"),
        F.lit(last_batch).cast("bigint").alias("last_batch")).write.mode("append").parquet(archive.rewrites)


def rewrite_by_month(spark: SparkSession, archive: MonthlyArchive, running: bool = True, whole: bool = False) -> None:
    """Rewrites the appends since the last rewrite into few files by month; ``whole`` rewrites the months too.

    The newest batch stays an append, since the stream may still be writing
    it; after the stream has ended without an error, ``running=False``
    covers that batch as well.  One rewrite at a time.
    """
    before, covered = _state(spark, archive)
    appends = _appends_after(spark, archive, covered)
    newest = appends.agg(F.max("batch_id")).first()[0]
    last = covered if newest is None else newest - 1 if running else newest
    fresh = _with_month(appends.where(F.col("batch_id") <= last).drop("batch_id"))
    if whole and before:
        rows, kept = _months(spark, archive, before).unionByName(fresh), []
    else:
        rows, kept = fresh, before
    if rows.isEmpty():
        return
    folder = f"rewrite={uuid.uuid4().hex}"
    # rebalancing makes files of the advised size: small months share a task, large ones are split
    rows.hint("rebalance", "month").write.partitionBy("month").parquet(sub(archive.months, folder))
    _note(spark, archive, [*kept, folder], last)


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", business_month(F.col("date_create")))


def _months(spark: SparkSession, archive: MonthlyArchive, folders: list[str]) -> DataFrame:
    return _read(spark, archive.months, folders, f"{ARCHIVE_SCHEMA}, rewrite string, month date").drop("rewrite")


def read_archive(spark: SparkSession, archive: MonthlyArchive) -> DataFrame:
    """Every archived signal once, with the business month of its creation; a filter on ``month`` prunes files."""
    folders, covered = _state(spark, archive)
    return _months(spark, archive, folders).unionByName(
        _with_month(_appends_after(spark, archive, covered).drop("batch_id")))
