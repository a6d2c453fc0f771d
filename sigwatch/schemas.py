"""Field definitions shared by every job.

Each field is declared once; wire schemas, renames, column limits and DDL
are derived from these lists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Topic names of the two message streams.
MONITORING_TOPIC = "monitoringserv"   # signals awaiting employee review
ANALYTICAL_TOPIC = "analyticalserv"   # approved signals

# Business time zone: stored SQL times are wall-clock times in this zone.
BUSINESS_ZONE = "Europe/Moscow"

# Signal taxonomy: the type that is approved automatically, the reviewed
# type (spelled as the upstream system spells it), and the kinds of each.
AUTO_TYPE = "AUTO"
REVIEW_TYPE = "VERIFICATED"
AUTO_KINDS = ["LAW_SUITS", "BANKRUPTCY"]
REVIEW_KINDS = [
    "REVENUE_DECREASE",
    "SUPPLIER_LOSS",
    "FINANCIAL_RISKS",
    "TURNOVER_INCREASE",
    "ACCOUNT_LOCK",
]
KNOWN_KINDS = AUTO_KINDS + REVIEW_KINDS

# Approver text of automatic approvals (a string, never a SQL null).
AUTO_APPROVER = "None"


@dataclass(frozen=True)
class Field:
    wire: str            # camelCase key in the JSON payload
    column: str          # snake_case column in tables
    is_time: bool = False
    max_chars: int | None = None   # VARCHAR limit of the SQL tables


BUSINESS_FIELDS = [
    Field("typeEvent", "type_event", max_chars=20),
    Field("kindEvent", "kind_event", max_chars=50),
    Field("idClient", "id_client", max_chars=10),
    Field("dateCreate", "date_create", is_time=True),
]
ANALYTICAL_FIELDS = BUSINESS_FIELDS + [
    Field("approvedBy", "approved_by", max_chars=20),
    Field("approvedDateTime", "approved_datetime", is_time=True),
]

BUSINESS_COLUMNS = [f.column for f in BUSINESS_FIELDS]
ANALYTICAL_COLUMNS = [f.column for f in ANALYTICAL_FIELDS]
STORED_COLUMNS = ["id"] + ANALYTICAL_COLUMNS


def fields_for(topic: str) -> list[Field]:
    """Payload fields carried by a topic."""
    if topic == MONITORING_TOPIC:
        return BUSINESS_FIELDS
    if topic == ANALYTICAL_TOPIC:
        return ANALYTICAL_FIELDS
    raise ValueError(f"unknown topic {topic!r}")


# Columns a Kafka source gives; the message dumps have the same layout.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

SIGNAL_SCHEMA = T.StructType([
    T.StructField("type_event", T.StringType()),
    T.StructField("kind_event", T.StringType()),
    T.StructField("id_client", T.StringType()),
    T.StructField("date_create", T.TimestampType()),
])
