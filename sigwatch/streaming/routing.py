"""Routing and publishing of raw signals as they arrive.

Each micro-batch of raw signals is routed by type and encoded: automatic
signals go to the approved-signals topic already approved, the rest to the
review topic.  File topics overwrite their own batch partition, so with the
checkpoint a restart neither loses nor repeats a signal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sigwatch.operators.encode import publish_routed, route_and_publish_rows
from sigwatch.sources.sinks import read_batches
from sigwatch.sources.topics import TopicSink
from sigwatch.streaming.common import Trigger

ROUTING_TRIGGER = Trigger(interval="1 second")


def start_routing(signals_stream: DataFrame, sinks: dict[str, TopicSink], checkpoint: str,
                  trigger: Trigger = ROUTING_TRIGGER) -> StreamingQuery:
    """Routes a stream of raw signals into ``sinks`` (one per topic name)."""
    routed = route_and_publish_rows(signals_stream)

    def publish(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            publish_routed(kept, sinks, batch_id)
        finally:
            kept.unpersist()

    writer = routed.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def published(spark: SparkSession, sinks: dict[str, TopicSink]) -> DataFrame:
    """Everything published to ``sinks`` so far, with its topic."""
    parts = [read_batches(spark, s.path, "key binary, value binary, topic string") for s in sinks.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("topic", "key", "value")
