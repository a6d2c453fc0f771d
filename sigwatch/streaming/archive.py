"""Archive of the signals sent for review (review topic -> append-only table).

Stateless: each message becomes one row, decoded leniently; malformed and
redelivered messages and late signals are all kept.  The file (or Delta)
sink with a checkpoint makes the archive exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sigwatch.functions.times import business_date
from sigwatch.operators.decode import decode_lenient
from sigwatch.schemas import MONITORING_TOPIC
from sigwatch.sources.topics import TopicSource
from sigwatch.streaming.common import Trigger

ARCHIVE_TRIGGER = Trigger(interval="20 seconds")
ARCHIVE_SCHEMA = "type_event string, kind_event string, id_client string, date_create timestamp"


def archive_rows(messages: DataFrame) -> DataFrame:
    """The archive's four columns for a batch or stream of review-topic messages."""
    return decode_lenient(messages, MONITORING_TOPIC, keep=[])


def start_archive(spark: SparkSession, source: TopicSource, archive_path: str, checkpoint: str,
                  trigger: Trigger = ARCHIVE_TRIGGER, fmt: str = "parquet",
                  by_day: bool = False) -> StreamingQuery:
    """Starts the archive query; ``fmt`` is ``"delta"`` where Delta is installed.

    With ``by_day`` the archive is partitioned by ``archive_day``, the Moscow
    date of creation (null for unreadable times), so readers that filter on a
    day range scan only those folders.
    """
    rows = archive_rows(source.read_stream(spark))
    if by_day:
        rows = rows.withColumn("archive_day", business_date(F.col("date_create")))
    writer = rows.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if by_day:
        writer = writer.partitionBy("archive_day")
    return trigger.apply(writer).start(archive_path)
