"""Lenient load of approved signals into the warehouse table.

Each micro-batch: decode leniently (malformed messages become all-null
rows), set aside rows over the column limits with a reason, give the rest
identity ids after every id used so far, convert times to Moscow
wall-clock time, and append.  A ledger row per batch records ids and
counts, which also serves operators watching the job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sigwatch.functions import times
from sigwatch.operators import contracts, identity
from sigwatch.operators.decode import decode_lenient
from sigwatch.schemas import ANALYTICAL_COLUMNS, ANALYTICAL_TOPIC
from sigwatch.sources import sinks
from sigwatch.sources.topics import TopicSource
from sigwatch.streaming.common import Ledger, LedgerCursor, Trigger, sub

WAREHOUSE_TRIGGER = Trigger(interval="35 seconds")


@dataclass(frozen=True)
class JdbcTable:
    """An existing SQL table to append to; the database assigns the identity."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class WarehouseLoad:
    """Output locations of a warehouse load under ``root``.

    With ``jdbc`` set, loaded rows are appended to that SQL table instead of
    the file table (at-least-once: a replayed batch is appended again).
    """

    root: str
    jdbc: JdbcTable | None = None

    @property
    def table(self) -> str:
        return sub(self.root, "analytical_event")

    @property
    def rejected(self) -> str:
        return sub(self.root, "rejected")

    @property
    def ledger(self) -> Ledger:
        return Ledger(sub(self.root, "batches"))

    @property
    def checkpoint(self) -> str:
        return sub(self.root, "checkpoint")


def checked_rows(messages: DataFrame) -> DataFrame:
    decoded = decode_lenient(messages, ANALYTICAL_TOPIC)
    return decoded.withColumn("reason", contracts.warehouse_reason())


def to_stored(rows: DataFrame, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Decoded signals as the SQL tables hold them: both times in business wall-clock time."""
    return rows.select(
        *keep, "type_event", "kind_event", "id_client",
        times.instant_to_business(F.col("date_create")).alias("date_create"),
        "approved_by",
        times.instant_to_business(F.col("approved_datetime")).alias("approved_datetime"),
    )


def load_batch(spark: SparkSession, out: WarehouseLoad, first_free_id: int,
               batch: DataFrame, batch_id: int, cursor: LedgerCursor | None = None) -> None:
    cursor = cursor or LedgerCursor(out.ledger)
    checked = checked_rows(batch).persist()
    try:
        base = max(first_free_id - 1, cursor.max_before(spark, batch_id, "last_id", default=0))
        accepted = checked.where(F.col("reason").isNull()).drop("reason")
        rows = identity.number_in_place(accepted, base)
        # loaded and rejected rows are counted while they are written
        ok, bad = Observation(f"loaded_{batch_id}"), Observation(f"rejected_{batch_id}")
        stored = to_stored(rows).observe(ok, F.count(F.lit(1)).alias("n"))
        if out.jdbc is None:
            sinks.write_batch(stored, out.table, batch_id)
        else:
            sinks.write_jdbc(stored.drop("id"), out.jdbc.url, out.jdbc.table, out.jdbc.properties)
        sinks.write_batch(checked.where(F.col("reason").isNotNull())
                          .select("partition", "offset", *ANALYTICAL_COLUMNS, "reason")
                          .observe(bad, F.count(F.lit(1)).alias("n")), out.rejected, batch_id)
        loaded, rejected = int(ok.get["n"]), int(bad.get["n"])
        cursor.record(spark, batch_id, read=loaded + rejected, loaded=loaded, rejected=rejected,
                          first_id=base + 1, last_id=base + loaded)
    finally:
        checked.unpersist()


def start_warehouse_load(spark: SparkSession, source: TopicSource, out: WarehouseLoad, existing_ids: DataFrame,
                         trigger: Trigger = WAREHOUSE_TRIGGER) -> StreamingQuery:
    """Starts the load; ids continue after the largest id of ``existing_ids``."""
    first_free = int(existing_ids.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]) + 1
    cursor = LedgerCursor(out.ledger)
    writer = (source.read_stream(spark).writeStream
              .foreachBatch(lambda df, bid: load_batch(spark, out, first_free, df, bid, cursor))
              .option("checkpointLocation", out.checkpoint))
    return trigger.apply(writer).start()


STORED_SCHEMA = ("id bigint, type_event string, kind_event string, id_client string, date_create timestamp_ntz, "
                 "approved_by string, approved_datetime timestamp_ntz")


def loaded_rows(spark: SparkSession, out: WarehouseLoad) -> DataFrame:
    return sinks.read_batches(spark, out.table, STORED_SCHEMA)


def batch_progress(spark: SparkSession, out: WarehouseLoad) -> DataFrame:
    """One row per micro-batch: messages read, loaded and rejected, and the ids used."""
    schema = "read bigint, loaded bigint, rejected bigint, first_id bigint, last_id bigint"
    if not sinks.table_exists(spark, out.ledger.path):
        return spark.createDataFrame([], "batch_id bigint, " + schema)
    rows = spark.read.parquet(out.ledger.path)
    return rows.select("batch_id", "read", "loaded", "rejected", "first_id", "last_id")
