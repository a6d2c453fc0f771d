"""Signals sent for review that nobody approves in time, reported while the topics run.

Both topics are read by one query.  Each micro-batch stores its signals and
approvals and how far every topic partition has been read.  Broker times
never fall within a partition, so once all partitions of the approvals have
passed a signal's time limit, no approval in time can still come, and the
signal is reported.  Which batch reports it follows from the stored
progress alone: once, also after a restart, however the topics are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sigwatch.operators.decode import MESSAGE_ID, accepted_rows, strict_verdict
from sigwatch.schemas import ANALYTICAL_TOPIC, BUSINESS_COLUMNS, MONITORING_TOPIC
from sigwatch.sources import sinks
from sigwatch.sources.topics import TopicSource
from sigwatch.streaming.common import Trigger, sub

OVERDUE_TRIGGER = Trigger(interval="1 minute")
MAX_WAIT_SECONDS = 86_400
SENT_SCHEMA = ("partition int, offset bigint, type_event string, kind_event string, id_client string, "
               "date_create timestamp, sent_time timestamp")


@dataclass(frozen=True)
class OverdueRun:
    """Where a run keeps its state and reports; ``partitions`` is the number of partitions of the approvals' topic."""

    root: str
    max_wait_s: int = MAX_WAIT_SECONDS
    partitions: int = 3

    @property
    def events(self) -> str:
        return sub(self.root, "events")

    @property
    def progress(self) -> str:
        return sub(self.root, "progress")

    @property
    def reports(self) -> str:
        return sub(self.root, "reports")

    @property
    def checkpoint(self) -> str:
        return sub(self.root, "checkpoint")

    def deadline(self) -> Column:
        """The last moment at which an approval answers a signal, in microseconds."""
        return F.unix_micros("sent_time") + self.max_wait_s * 1_000_000


def _read_so_far(spark: SparkSession, run: OverdueRun, last_batch: int) -> int:
    """The broker time (microseconds) up to which all approvals are known after a batch; very early if some partition is unread."""
    seen = spark.read.parquet(run.progress).where(
        (F.col("batch_id") <= last_batch) & (F.col("topic") == ANALYTICAL_TOPIC)).groupBy("partition").agg(F.max("latest").alias("latest"))
    row = seen.agg(F.count(F.lit(1)).alias("n"), F.min("latest").alias("known")).first()
    return row["known"] if row["n"] >= run.partitions else -(1 << 62)


def _unanswered(spark: SparkSession, run: OverdueRun, sent: DataFrame, last_batch: int) -> DataFrame:
    approvals = _events(spark, run, ANALYTICAL_TOPIC).where(F.col("batch_id") <= last_batch)
    answers = approvals.select(*[F.col(c).alias(f"_{c}") for c in BUSINESS_COLUMNS], F.unix_micros("sent_time").alias("_approved"))
    match = F.col("_approved").between(F.unix_micros("sent_time"), run.deadline())
    for c in BUSINESS_COLUMNS:
        match = match & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return sent.join(answers, match, "left_anti")


def _events(spark: SparkSession, run: OverdueRun, topic: str) -> DataFrame:
    schema = f"{SENT_SCHEMA}, topic string, batch_id bigint"
    return spark.read.schema(schema).parquet(run.events).where(F.col("topic") == topic).drop("topic")


def watch_batch(spark: SparkSession, run: OverdueRun, batch: DataFrame, batch_id: int) -> None:
    kept = batch.persist()
    try:
        def accepted(topic: str) -> DataFrame:
            keep = [*MESSAGE_ID, "timestamp"]
            rows = accepted_rows(strict_verdict(kept.where(F.col("topic") == topic), topic, keep), topic, keep)
            return rows.select(*MESSAGE_ID, *BUSINESS_COLUMNS, F.col("timestamp").alias("sent_time"), F.lit(topic).alias("topic"))

        sinks.write_batch(accepted(MONITORING_TOPIC).unionByName(accepted(ANALYTICAL_TOPIC)), run.events, batch_id)
        sinks.write_batch(kept.groupBy("topic", "partition").agg(F.max(F.unix_micros("timestamp")).alias("latest")), run.progress, batch_id)
    finally:
        kept.unpersist()
    if not sinks.table_exists(spark, run.events) or not sinks.table_exists(spark, run.progress):
        return
    before, now = _read_so_far(spark, run, batch_id - 1), _read_so_far(spark, run, batch_id)
    due = run.deadline() < now
    newly = (F.col("batch_id") == batch_id) | (run.deadline() >= before)
    sent = _events(spark, run, MONITORING_TOPIC).where((F.col("batch_id") <= batch_id) & due & newly).drop("batch_id")
    sinks.write_batch(_unanswered(spark, run, sent, batch_id), run.reports, batch_id)


def start_overdue_watch(spark: SparkSession, sent: TopicSource, approved: TopicSource, run: OverdueRun,
                        trigger: Trigger = OVERDUE_TRIGGER) -> StreamingQuery:
    """Reports signals of ``sent`` without an equal approval in ``approved`` within the run's time limit."""
    both = sent.read_stream(spark).unionByName(approved.read_stream(spark))
    writer = (both.writeStream.foreachBatch(lambda df, bid: watch_batch(spark, run, df, bid))
              .option("checkpointLocation", run.checkpoint))
    return trigger.apply(writer).start()


def overdue_reviews(spark: SparkSession, run: OverdueRun) -> DataFrame:
    """All signals overdue at the latest broker time of either topic: those reported, and those whose
    time is up although some partition has not been heard of since."""
    reported = sinks.read_batches(spark, run.reports, SENT_SCHEMA)
    if not sinks.table_exists(spark, run.events):
        return reported
    last, latest = spark.read.parquet(run.progress).agg(F.max("batch_id"), F.max("latest")).first()
    open_ = (run.deadline() >= _read_so_far(spark, run, last)) & (run.deadline() < latest)
    return reported.unionByName(_unanswered(spark, run, _events(spark, run, MONITORING_TOPIC).where(open_).drop("batch_id"), last))
