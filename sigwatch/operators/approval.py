"""Routing and approval of signals.

A signal whose type is exactly ``AUTO`` is approved at once, with the text
``None`` as approver and its creation time as approval time.  Everything
else (other case, spaces, unknown words, empty text, null) goes to employee
review.  The reviewing employee is a seeded hash of the signal's four
fields, so a retry gives the same answer and equal signals get equal
approvers; the review clock is an argument.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigwatch.functions import times
from sigwatch.schemas import (
    ANALYTICAL_TOPIC,
    AUTO_APPROVER,
    AUTO_TYPE,
    BUSINESS_COLUMNS,
    MONITORING_TOPIC,
)

EMPLOYEE_PREFIX = "employee "
EMPLOYEES = 100


def is_auto(type_event: Column) -> Column:
    """Exactly ``AUTO``; null and every other text is false, never null."""
    return F.coalesce(type_event == F.lit(AUTO_TYPE), F.lit(False))


def route_by_type(signals: DataFrame) -> DataFrame:
    """Adds ``route``: the topic each signal is published to."""
    route = F.when(is_auto(F.col("type_event")), F.lit(ANALYTICAL_TOPIC)).otherwise(F.lit(MONITORING_TOPIC))
    return signals.select(*BUSINESS_COLUMNS, route.alias("route"))


def auto_approve(signals: DataFrame) -> DataFrame:
    """Approves the automatic signals at creation time; other rows are dropped."""
    return signals.where(is_auto(F.col("type_event"))).select(
        *BUSINESS_COLUMNS,
        F.lit(AUTO_APPROVER).alias("approved_by"),
        F.col("date_create").alias("approved_datetime"),
    )


def _field_code(c: Column) -> Column:
    # length-prefixed, so that field boundaries and nulls cannot collide
    return F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-"))


def approver_for(type_event: Column, kind_event: Column, id_client: Column, date_create: Column) -> Column:
    """``employee NN``: a deterministic, evenly spread function of the four fields.

    NN is the first 32 bits of an MD5 digest of the fields (time as epoch
    milliseconds) modulo 100, zero-padded to two digits.
    """
    millis = times.instant_to_millis(date_create).cast("string")
    key = F.concat_ws("|", *[_field_code(c) for c in (type_event, kind_event, id_client, millis)])
    bucket = F.pmod(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint"), F.lit(EMPLOYEES))
    return F.concat(F.lit(EMPLOYEE_PREFIX), F.lpad(bucket.cast("string"), 2, "0"))


def assign_approver(signals: DataFrame) -> DataFrame:
    return signals.select(
        *BUSINESS_COLUMNS,
        approver_for(*[F.col(c) for c in BUSINESS_COLUMNS]).alias("approved_by"),
    )


def review_sent(signals: DataFrame) -> DataFrame:
    """Signals that go to employee review (everything not exactly AUTO)."""
    return signals.where(~is_auto(F.col("type_event")))


def manual_approve(signals: DataFrame, review_time: Column | None = None) -> DataFrame:
    """Approves every given signal by an employee at ``review_time``.

    One row in, one row out: no type or kind check.  ``review_time`` defaults
    to the query's clock (``current_timestamp``).
    """
    clock = review_time if review_time is not None else F.current_timestamp()
    return signals.select(
        *BUSINESS_COLUMNS,
        approver_for(*[F.col(c) for c in BUSINESS_COLUMNS]).alias("approved_by"),
        clock.cast("timestamp").alias("approved_datetime"),
    )


def merge_approved(automatic: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Automatic and reviewed approvals meet in one stream; duplicates stay."""
    return automatic.unionByName(reviewed)


def approve_all(signals: DataFrame, review_time: Column | None = None) -> DataFrame:
    """Every signal once, approved automatically or by review (instants)."""
    return merge_approved(auto_approve(signals), manual_approve(review_sent(signals), review_time))


def to_business_time(approved: DataFrame) -> DataFrame:
    """Instants to business wall-clock ``timestamp_ntz`` for SQL tables."""
    return approved.withColumns({
        "date_create": times.instant_to_business(F.col("date_create")),
        "approved_datetime": times.instant_to_business(F.col("approved_datetime")),
    })


def signal_ledger(signals: DataFrame, review_time: Column | None = None) -> DataFrame:
    """All signals approved once and listed in business time."""
    return to_business_time(approve_all(signals, review_time))
