"""Live counts over the topics, with checkpointed state and no dropped late data.

There is deliberately no watermark: a signal created a year before the
rest still updates its hour's count.  The state is one counter per key
(hour and kind; client and day), which grows with the key space, not with
the number of messages.  Each micro-batch appends the counters it changed
to a log partitioned by batch id; counters only grow, so the current
value of a key is its largest logged value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sigwatch.functions import times
from sigwatch.operators.decode import decode_lenient
from sigwatch.schemas import ANALYTICAL_TOPIC, MONITORING_TOPIC
from sigwatch.sources import sinks
from sigwatch.sources.topics import TopicSource
from sigwatch.streaming.common import Trigger, sub

COUNTS_TRIGGER = Trigger(interval="20 seconds")


@dataclass(frozen=True)
class CountsRun:
    root: str

    @property
    def log(self) -> str:
        return sub(self.root, "updates")

    @property
    def checkpoint(self) -> str:
        return sub(self.root, "checkpoint")


def hourly_kind_counts(messages: DataFrame) -> DataFrame:
    """Counts per creation hour (UTC-aligned) and kind; works on batch or stream."""
    decoded = decode_lenient(messages, ANALYTICAL_TOPIC, keep=[]).where(F.col("date_create").isNotNull())
    return decoded.groupBy(F.window("date_create", "1 hour").alias("w"), "kind_event").agg(
        F.count(F.lit(1)).alias("signals")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "kind_event", "signals")


def client_day_counts(messages: DataFrame) -> DataFrame:
    """Counts per client and Moscow day of creation; works on batch or stream."""
    decoded = decode_lenient(messages, MONITORING_TOPIC, keep=[]).where(
        F.col("id_client").isNotNull() & F.col("date_create").isNotNull())
    return decoded.groupBy("id_client", times.business_date(F.col("date_create")).alias("day")).agg(
        F.count(F.lit(1)).alias("signals"))


def _append_updates(rows: DataFrame, path: str, batch_id: int) -> None:
    sinks.write_batch(rows, path, batch_id)


def start_hourly_kind_counts(spark: SparkSession, source: TopicSource, run: CountsRun,
                             trigger: Trigger = COUNTS_TRIGGER) -> StreamingQuery:
    counts = hourly_kind_counts(source.read_stream(spark))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: _append_updates(df, run.log, bid))
              .option("checkpointLocation", run.checkpoint))
    return trigger.apply(writer).start()


def start_client_daily_alerts(spark: SparkSession, source: TopicSource, run: CountsRun, threshold: int = 3,
                              trigger: Trigger = COUNTS_TRIGGER) -> StreamingQuery:
    counts = client_day_counts(source.read_stream(spark)).where(F.col("signals") >= threshold)
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: _append_updates(df, run.log, bid))
              .option("checkpointLocation", run.checkpoint))
    return trigger.apply(writer).start()


HOURLY_SCHEMA = "window_start timestamp, window_end timestamp, kind_event string, signals bigint"
ALERT_SCHEMA = "id_client string, day date, signals bigint"


def current_hourly_counts(spark: SparkSession, run: CountsRun) -> DataFrame:
    log = sinks.read_batches(spark, run.log, HOURLY_SCHEMA)
    return log.groupBy("window_start", "window_end", "kind_event").agg(F.max("signals").alias("signals"))


def current_alerts(spark: SparkSession, run: CountsRun) -> DataFrame:
    log = sinks.read_batches(spark, run.log, ALERT_SCHEMA)
    return log.groupBy("id_client", "day").agg(F.max("signals").alias("signals"))
