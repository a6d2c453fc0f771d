"""Decoding of topic messages into signal rows, lenient and strict.

Both decoders are plain projections over a message DataFrame (batch or
streaming): one ``from_json`` per message, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigwatch.functions import payload
from sigwatch.schemas import fields_for

MESSAGE_ID = ["partition", "offset"]


def behind_barrier(df: DataFrame, columns: list) -> DataFrame:
    """Projects ``columns`` through a one-row generator.

    Filters on these columns then stay above the projection instead of
    being pushed down and evaluating the payload parse a second time.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def decode_lenient(messages: DataFrame, topic: str, keep: list[str] | None = None) -> DataFrame:
    """One row per message, none dropped; unreadable fields are null.

    ``keep`` lists message columns to carry along (default partition, offset).
    """
    keep = MESSAGE_ID if keep is None else keep
    fields = fields_for(topic)
    texts = messages.select(*keep, payload.payload_text(F.col("value")).alias(payload.TEXT))
    parsed = texts.withColumn("_parsed", payload.lenient_struct(F.col(payload.TEXT), fields))
    columns = payload.lenient_columns(F.col(payload.TEXT), F.col("_parsed"), fields)
    return behind_barrier(parsed, [*[F.col(c) for c in keep], *columns])


def strict_verdict(messages: DataFrame, topic: str, keep: list[str] | None = None) -> DataFrame:
    """Strict verdict per message: the kept columns, ``value``, ``reason``
    (null when accepted) and the decoded fields.

    The payload is parsed once; reason and fields are read from that parse.
    The verdict is one wide row behind a generator, so that filters on
    ``reason`` are applied to it instead of being pushed down onto a second
    parse of the payload.
    """
    keep = MESSAGE_ID if keep is None else keep
    fields = fields_for(topic)
    parsed = payload.parse_strict(messages, fields, keep)
    verdict = F.struct(*[F.col(c) for c in keep], F.col("value"), F.col(payload.TEXT).alias("text"),
                       payload.strict_reason(fields).alias("reason"), *payload.strict_columns(fields))
    return parsed.select(F.inline(F.array(verdict)))


def read_both_ways(messages: DataFrame, topic: str, keep: list[str] | None = None) -> DataFrame:
    """Both decoders' readings of each message from one pass over its text.

    ``reason`` is the strict decoder's (null when it accepts), ``strict`` holds
    the fields it decodes and ``lenient`` those of the lenient decoder, both as
    structs of the same columns; ``text`` is the message itself.
    """
    keep = MESSAGE_ID if keep is None else keep
    fields = fields_for(topic)
    text = F.col(payload.TEXT)
    parsed = payload.parse_strict(messages, fields, keep).withColumn("_lenient", payload.lenient_struct(text, fields))
    return behind_barrier(parsed, [
        *[F.col(c) for c in keep], text.alias("text"), payload.strict_reason(fields).alias("reason"),
        F.struct(*payload.strict_columns(fields)).alias("strict"),
        F.struct(*payload.lenient_columns(text, F.col("_lenient"), fields)).alias("lenient")])


def persisted_verdict(messages: DataFrame, topic: str) -> DataFrame:
    """``strict_verdict`` persisted for a batch that is written to several tables.

    Only rejected messages keep their text: an accepted one is held by its
    fields, which take a fraction of the memory.
    """
    judged = strict_verdict(messages, topic)
    return judged.drop("value").withColumn("text", F.when(F.col("reason").isNotNull(), F.col("text"))).persist()


def accepted_rows(judged: DataFrame, topic: str, keep: list[str] | None = None) -> DataFrame:
    keep = MESSAGE_ID if keep is None else keep
    columns = [f.column for f in fields_for(topic)]
    return judged.where(F.col("reason").isNull()).select(*keep, *columns)


def rejected_rows(judged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = MESSAGE_ID if keep is None else keep
    return judged.where(F.col("reason").isNotNull()).select(*keep, F.col("text").alias("value"), "reason")


def decode_strict(messages: DataFrame, topic: str, keep: list[str] | None = None, fail_on_bad: bool = False) -> DataFrame:
    """Messages the strict decoder accepts, with their decoded fields.

    Rejected messages are left out, or fail the job when ``fail_on_bad`` is set.
    """
    judged = strict_verdict(messages, topic, keep)
    if fail_on_bad:
        refuse = F.raise_error(F.concat(F.lit("rejected message: "), F.col("reason"))).cast("string")
        judged = judged.withColumn("reason", F.when(F.col("reason").isNotNull(), refuse))
    return accepted_rows(judged, topic, keep)


def quarantine(messages: DataFrame, topic: str, keep: list[str] | None = None) -> DataFrame:
    """Messages the strict decoder rejects, each with one reason and its text."""
    return rejected_rows(strict_verdict(messages, topic, keep), keep)
