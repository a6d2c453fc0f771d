"""Jobs over the two topic dumps: decoding, quarantine and topic health."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigwatch.functions import payload, times
from sigwatch.operators import contracts, decode, identity
from sigwatch.schemas import (
    ANALYTICAL_TOPIC,
    BUSINESS_COLUMNS,
    MONITORING_TOPIC,
    fields_for,
)
from sigwatch.session import share_package, written
from sigwatch.sources.tables import read_messages, read_table

MONITORING_TABLE = "monitoring_messages"
ANALYTICAL_TABLE = "analytical_messages"


def _monitoring(spark, folder):
    return read_messages(spark, folder, MONITORING_TABLE)


def _analytical(spark, folder):
    return read_messages(spark, folder, ANALYTICAL_TABLE)


def decode_monitoring_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Review-topic messages decoded as the archive job does; none dropped."""
    return decode.decode_lenient(_monitoring(spark, folder), MONITORING_TOPIC)


def decode_analytical_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Approved-signal messages decoded as the warehouse job does; none dropped."""
    return decode.decode_lenient(_analytical(spark, folder), ANALYTICAL_TOPIC)


def decode_monitoring_strict(spark: SparkSession, folder: str, fail_on_bad: bool = False) -> DataFrame:
    """Review-topic messages the review service accepts; ``fail_on_bad`` stops at a rejected one instead."""
    return decode.decode_strict(_monitoring(spark, folder), MONITORING_TOPIC, fail_on_bad=fail_on_bad)


def decode_analytical_strict(spark: SparkSession, folder: str, fail_on_bad: bool = False) -> DataFrame:
    """Approved-signal messages the audited loader accepts; ``fail_on_bad`` stops at a rejected one instead."""
    return decode.decode_strict(_analytical(spark, folder), ANALYTICAL_TOPIC, fail_on_bad=fail_on_bad)


def quarantine_monitoring_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Review-topic messages the strict decoder rejects, with one reason each, from the quarantine table written here."""
    return written(decode.quarantine(_monitoring(spark, folder), MONITORING_TOPIC), "quarantine_monitoring")


def quarantine_analytical_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Approved-signal messages the strict decoder rejects, with one reason each, from the quarantine table written here."""
    return written(decode.quarantine(_analytical(spark, folder), ANALYTICAL_TOPIC), "quarantine_analytical")


def _both_topics(spark, folder) -> DataFrame:
    return _monitoring(spark, folder).unionByName(_analytical(spark, folder))


@F.pandas_udf(T.IntegerType())
def first_invalid_utf8_byte(values: pd.Series) -> pd.Series:
    """0-based position where the first invalid UTF-8 sequence starts (null if valid)."""
    def start(b):
        if b is None:
            return None
        try:
            bytes(b).decode("utf-8")
            return None
        except UnicodeDecodeError as err:
            return err.start
    return values.map(start).astype("Int32")


def invalid_utf8_rows(messages: DataFrame) -> DataFrame:
    # the JVM check keeps the Python helper to the few invalid payloads
    bad = messages.where(F.col("value").isNotNull() & ~F.is_valid_utf8(F.col("value").cast("string")))
    return bad.select(
        "topic", "partition", "offset",
        F.octet_length("value").cast("int").alias("byte_length"),
        first_invalid_utf8_byte(F.col("value")).alias("first_bad_byte"),
    )


def invalid_utf8_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of both topics whose payload bytes are not valid UTF-8."""
    share_package(spark)
    return invalid_utf8_rows(_both_topics(spark, folder))


def key_inventory(messages: DataFrame) -> DataFrame:
    objects = messages.where(payload.is_standard_object(F.col("value")))
    keys = objects.select(
        "topic", F.explode(F.array_distinct(F.json_object_keys(payload.payload_text(F.col("value"))))).alias("key_name"))
    counted = keys.groupBy("topic", "key_name").agg(F.count(F.lit(1)).alias("messages"))
    analytical = [f.wire for f in fields_for(ANALYTICAL_TOPIC)]
    business = [f.wire for f in fields_for(MONITORING_TOPIC)]
    known = (F.when(F.col("topic") == ANALYTICAL_TOPIC, F.col("key_name").isin(analytical))
             .otherwise(F.col("key_name").isin(business)))
    return counted.select("topic", "key_name", "messages", known.alias("known"))


def payload_key_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level JSON keys per topic, to catch drift and misspelled fields."""
    return key_inventory(_both_topics(spark, folder))


def offsets_summary(messages: DataFrame) -> DataFrame:
    out = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")
    return out.select("topic", "partition", "messages", "first_offset", "last_offset",
                      missing.alias("missing_offsets"), "first_timestamp", "last_timestamp", "null_values")


def partition_offsets_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: message count, offset range, gaps, time range, null values."""
    return offsets_summary(_both_topics(spark, folder))


def redeliveries(messages: DataFrame) -> DataFrame:
    return (messages.where(F.col("value").isNotNull())
            .groupBy("topic", "value").agg(
                F.count(F.lit(1)).alias("copies"),
                F.min("timestamp").alias("first_timestamp"),
                F.max("timestamp").alias("last_timestamp"),
                F.count_distinct("partition").cast("int").alias("partitions"))
            .where(F.col("copies") >= 2))


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads that reached a topic more than once (reported, never removed)."""
    return redeliveries(_both_topics(spark, folder))


def late_rows(messages: DataFrame, max_lag_ms: int) -> DataFrame:
    decoded = decode.decode_lenient(messages, ANALYTICAL_TOPIC, keep=["partition", "offset", "timestamp"])
    lag = times.instant_diff_millis(F.col("timestamp"), F.col("date_create"))
    return (decoded.where(F.col("date_create").isNotNull())
            .select("partition", "offset", "id_client", "kind_event", "date_create", "timestamp", lag.alias("lag_ms"))
            .where(F.col("lag_ms") > max_lag_ms))


def late_signals(spark: SparkSession, folder: str, max_lag_ms: int = times.DAY_MS) -> DataFrame:
    """Approved-signal messages that reached the broker more than ``max_lag_ms`` after creation."""
    return late_rows(_analytical(spark, folder), max_lag_ms)


def business_times(messages: DataFrame) -> DataFrame:
    parsed = messages.select("partition", "offset", payload.lenient_struct(
        payload.payload_text(F.col("value")), fields_for(ANALYTICAL_TOPIC)).alias("_parsed"))
    millis = parsed.select(
        "partition", "offset",
        times.integer_millis(F.col("_parsed.dateCreate")).alias("date_create_ms"),
        times.integer_millis(F.col("_parsed.approvedDateTime")).alias("approved_ms"))
    created = times.millis_to_instant(F.col("date_create_ms"))
    return millis.select(
        "partition", "offset", "date_create_ms",
        created.alias("date_create"),
        times.instant_to_business(created).alias("date_create_msk"),
        "approved_ms",
        times.instant_to_business(times.millis_to_instant(F.col("approved_ms"))).alias("approved_msk"),
    )


def millis_to_business_time(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch-millisecond times of approved-signal messages as instants and Moscow times."""
    return business_times(_analytical(spark, folder))


def warehouse_check(messages: DataFrame) -> DataFrame:
    decoded = decode.decode_lenient(messages, ANALYTICAL_TOPIC)
    return contracts.check_warehouse(decoded, keep=["partition", "offset"])


def warehouse_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded approved-signal messages checked against the warehouse column limits."""
    return warehouse_check(_analytical(spark, folder))


def assign_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Identity ids continuing after the warehouse's last id, for the rows to load."""
    accepted = warehouse_check(_analytical(spark, folder)).where("accepted").select("partition", "offset")
    base = identity.max_id(read_table(spark, folder, "warehouse_events"))
    return identity.assign_ids(accepted, base, ["partition", "offset"], identity.ID_BUCKETS)


def backlog(sent: DataFrame, approved: DataFrame) -> DataFrame:
    """Sent signals minus their approvals, compared on the four fields, null equal to null."""
    both = sent.withColumn("_n", F.lit(1)).unionByName(approved.withColumn("_n", F.lit(-1)))
    return both.groupBy(*BUSINESS_COLUMNS).agg(F.sum("_n").alias("pending")).where(F.col("pending") > 0)


def review_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Signals sent for review that have not come back approved."""
    sent = decode.decode_strict(_monitoring(spark, folder), MONITORING_TOPIC)
    approved = decode.decode_strict(_analytical(spark, folder), ANALYTICAL_TOPIC)
    return backlog(sent.select(*BUSINESS_COLUMNS), approved.select(*BUSINESS_COLUMNS))


AGE_BANDS = [(3_600, "under_1h"), (86_400, "1h_to_1d"), (7 * 86_400, "1d_to_7d")]


def pending_ages(pending: DataFrame, as_of) -> DataFrame:
    """Pending review counts per kind and age band, with the oldest creation time."""
    age = times.instant_diff_seconds(as_of, F.col("date_create"))
    band = F.lit("over_7d")
    for limit, name in reversed(AGE_BANDS):
        band = F.when(age < limit, F.lit(name)).otherwise(band)
    band = F.when(F.col("date_create").isNull(), F.lit("unknown")).otherwise(band)
    return pending.groupBy("kind_event", band.alias("age_band")).agg(
        F.sum("pending").cast("bigint").alias("signals"), F.min("date_create").alias("oldest_created"))


def pending_review_age(spark: SparkSession, folder: str) -> DataFrame:
    """How long the signals still awaiting review have waited, by kind and age band.

    Ages are taken as of the latest broker time seen on either topic.
    """
    as_of = _both_topics(spark, folder).agg(F.max("timestamp")).scalar()
    return pending_ages(review_backlog(spark, folder), as_of)


PARTITION_OFFSETS_SUMMARY_SQL = """
SELECT topic, partition, count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM (SELECT * FROM monitoring_messages UNION ALL SELECT * FROM analytical_messages)
GROUP BY topic, partition
"""

REDELIVERED_MESSAGES_SQL = """
SELECT topic, value, count(*) AS copies, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp, CAST(count(DISTINCT partition) AS INTEGER) AS partitions
FROM (SELECT * FROM monitoring_messages UNION ALL SELECT * FROM analytical_messages)
WHERE value IS NOT NULL
GROUP BY topic, value HAVING count(*) >= 2
"""
