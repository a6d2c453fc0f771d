"""Per-client snapshot of the latest signal, kept up to date by merging batches.

Each merge combines the snapshot of the last merged batch with the new
batch's per-client summary and writes a new snapshot version; the batch id
is recorded only after the version is complete.  A batch already recorded
is skipped, so rerunning it changes nothing, and a batch interrupted
before its record is merged again from the same previous version.

The latest signal of a client is the one with the largest time; among rows
at that time, the one whose (kind_event, type_event) sorts lowest, nulls
first.  Both parts of the merge are associative, so batches can arrive in
any grouping.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sigwatch.sources import sinks
from sigwatch.streaming.common import Ledger, LedgerCursor, Trigger, sub

SNAPSHOT_TRIGGER = Trigger(interval="1 minute")


@dataclass(frozen=True)
class Snapshot:
    root: str

    @property
    def versions(self) -> str:
        return sub(self.root, "versions")

    @property
    def ledger(self) -> Ledger:
        return Ledger(sub(self.root, "merged"))

    @property
    def checkpoint(self) -> str:
        return sub(self.root, "checkpoint")

    def version(self, batch_id: int) -> str:
        """Folder of the snapshot written by ``batch_id``; read alone, without listing the others."""
        return sub(self.versions, f"batch_id={int(batch_id)}")


def _latest_key() -> F.Column:
    # newest time first, then lowest kind and type; nulls sort first
    return F.struct(
        (-F.unix_micros("date_create")).alias("neg_time"),
        F.col("kind_event"), F.col("type_event"))


def summarize(signals: DataFrame) -> DataFrame:
    """Per client: the latest-signal key and the number of counted rows."""
    rows = signals.where(F.col("id_client").isNotNull() & F.col("date_create").isNotNull())
    return rows.groupBy("id_client").agg(
        F.min(_latest_key()).alias("latest"), F.count(F.lit(1)).alias("signals"))


def combine(*summaries: DataFrame) -> DataFrame:
    union = summaries[0]
    for s in summaries[1:]:
        union = union.unionByName(s)
    return union.groupBy("id_client").agg(F.min("latest").alias("latest"),
                                          F.sum("signals").cast("bigint").alias("signals"))


def present(summary: DataFrame) -> DataFrame:
    return summary.select(
        "id_client",
        F.timestamp_micros(-F.col("latest.neg_time")).alias("date_create"),
        F.col("latest.kind_event").alias("kind_event"),
        F.col("latest.type_event").alias("type_event"),
        "signals",
    )


def current_version(spark: SparkSession, snap: Snapshot, before: int | None = None) -> int | None:
    rows = snap.ledger.rows(spark) if before is None else snap.ledger.before(spark, before)
    if rows is None:
        return None
    value = rows.agg(F.max("batch_id")).first()[0]
    return None if value is None else int(value)


def merge_batch(spark: SparkSession, snap: Snapshot, batch: DataFrame, batch_id: int,
                cursor: LedgerCursor | None = None) -> None:
    cursor = cursor or LedgerCursor(snap.ledger)
    if cursor.follows(batch_id):
        previous = batch_id - 1
    else:
        if snap.ledger.entry(spark, batch_id) is not None:
            return
        previous = current_version(spark, snap, before=batch_id)
    parts = [summarize(batch)]
    if previous is not None:
        parts.append(spark.read.parquet(snap.version(previous)))
    sinks.write_batch(combine(*parts), snap.versions, batch_id)
    cursor.record(spark, batch_id, merged_from=-1 if previous is None else previous)


def start_snapshot(spark: SparkSession, signals_stream: DataFrame, snap: Snapshot,
                   trigger: Trigger = SNAPSHOT_TRIGGER) -> StreamingQuery:
    cursor = LedgerCursor(snap.ledger)
    writer = (signals_stream.writeStream
              .foreachBatch(lambda df, bid: merge_batch(spark, snap, df, bid, cursor))
              .option("checkpointLocation", snap.checkpoint))
    return trigger.apply(writer).start()


def read_snapshot(spark: SparkSession, snap: Snapshot) -> DataFrame:
    version = current_version(spark, snap)
    if version is None:
        raise ValueError("no batch merged yet")
    return present(spark.read.parquet(snap.version(version)))
