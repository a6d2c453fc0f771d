"""Message payload text and the two ways of reading it.

*Lenient* parsing is what the streaming load jobs do: ``from_json`` with an
all-text schema, unknown keys ignored, single quotes allowed, malformed
payloads kept as all-null rows.

*Strict* parsing is what the review service and the audited loader do: a
message is accepted only if it is one standard JSON object with known keys
of the right shape.  Instead of throwing on the first bad message, every
message gets a reject reason (or none), so good and bad messages can be
split in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigwatch.functions import times
from sigwatch.schemas import Field

CORRUPT = "_corrupt"

STRICT_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "columnNameOfCorruptRecord": CORRUPT,
}


def payload_text(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def trim_json_ws(text: Column) -> Column:
    return F.trim(text, F.lit(" \t\n\r"))


_STRING = r'(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|' + r"'[^'\\]*+(?:\\.[^'\\]*+)*+')"


def _nested_pattern(levels: int = 5) -> str:
    """Pattern of one JSON object or array, with up to ``levels`` levels of nesting."""
    inner = rf"""[^"'{{}}\[\]]++|{_STRING}"""
    nested = rf"[{{\[](?:{inner})*+[}}\]]"
    for _ in range(levels - 1):
        nested = rf"[{{\[](?:{inner}|{nested})*+[}}\]]"
    return nested


_BARE = rf"""(?:[^"'{{}}\[\],\s]++|{_nested_pattern()})"""


def _key_pattern(key: str) -> str:
    """Pattern of a quoted key, each letter plain or as its Unicode escape."""
    letters = "".join(rf"(?:{c}|\\u(?i:{ord(c):04x}))" for c in key)
    return rf"""["']{letters}["']"""


def written_token(text: Column, key: str) -> Column:
    """The unquoted value of a top-level ``key`` exactly as it stands in a parseable object, else empty text.

    All members are read in one pass without backtracking, so time is linear
    and the stack constant however many keys there are; of repeated keys the
    last counts, as in Spark's own parse.
    """
    member = rf"(?:{_key_pattern(key)}\s*+:\s*+({_BARE}?+)|{_STRING}\s*+:\s*+{_BARE}?+){_STRING}?+"
    return F.regexp_extract(text, rf"^\s*+\{{(?:\s*+{member}\s*+,?+)*+", 1)


# How Spark's parse shows the values it rewrites: 7.10 as 7.1, 1e3 as 1000.0, -0 as 0, objects without spaces
_REWRITTEN = r'^(?:0\z|"?-?(?:[0-9]+[.]|Infinity)|[{\[])'


def as_written(text: Column, key: str, value: Column, rewritten: Column | None = None) -> Column:
    """``value`` of a top-level ``key``, with numbers, objects and arrays as they stand in ``text``.

    The text is searched only for values that the parse may have rewritten
    (by default judged by their form).  Values nested more than five levels
    deep keep Spark's form.
    """
    suspect = value.rlike(_REWRITTEN) if rewritten is None else rewritten
    return F.when(suspect, F.coalesce(F.nullif(written_token(text, key), F.lit("")), value)).otherwise(value)


def lenient_struct(text: Column, fields: list[Field]) -> Column:
    """All-text struct of the payload keys, as ``from_json`` reads it."""
    schema = T.StructType([T.StructField(f.wire, T.StringType()) for f in fields])
    return F.from_json(text, schema)


def lenient_columns(text: Column, parsed: Column, fields: list[Field]) -> list[Column]:
    """Snake-case columns from a message's text and its lenient parse (a column holding
    ``lenient_struct``); times become instants."""
    out = []
    for f in fields:
        raw = parsed.getField(f.wire)
        out.append((times.text_to_instant(raw) if f.is_time else as_written(text, f.wire, raw)).alias(f.column))
    return out


def holds_nested_value(text: Column, fields: list[Field]) -> Column:
    """True if any of the payload's known keys, read leniently, holds an object or array."""
    parsed = F.from_json(text, T.StructType([T.StructField(f.wire, T.VariantType()) for f in fields]))
    kinds = F.array(*[F.schema_of_variant(parsed.getField(f.wire)) for f in fields])
    return F.exists(kinds, lambda kind: F.coalesce(_is_nested(kind), F.lit(False)))


def strict_struct(text: Column, fields: list[Field]) -> Column:
    """Variant-typed struct of the known keys plus the corrupt-record text."""
    schema = T.StructType(
        [T.StructField(f.wire, T.VariantType()) for f in fields]
        + [T.StructField(CORRUPT, T.StringType())]
    )
    return F.from_json(text, schema, STRICT_OPTIONS)


def kind_column(f: Field) -> str:
    return f"_kind_{f.wire}"


def _is_nested(kind: Column) -> Column:
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def _is_json_null(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def strict_time(v: Column, kind: Column) -> Column:
    """Instant of a strictly decoded time value (null for null or missing).

    ``kind`` is the value's variant type name (``schema_of_variant``).
    """
    as_text = F.try_variant_get(v, "$", "string")
    from_int = times.millis_to_instant(times_in_range(F.try_variant_get(v, "$", "bigint")))
    from_digits = times.millis_to_instant(
        F.when(as_text.rlike(r"^[0-9]+\z"), times_in_range(as_text.try_cast("long"))))
    from_iso = times.iso_to_instant(as_text)
    return (
        F.when(_is_json_null(v), F.lit(None).cast("timestamp"))
        .when(kind == "BIGINT", from_int)
        .when(kind == "STRING", F.coalesce(from_digits, from_iso))
    )


def times_in_range(ms: Column) -> Column:
    return F.when((ms >= times.MIN_MILLIS) & (ms <= times.MAX_MILLIS), ms)


PARSED = "_parsed"
TEXT = "_text"
KEYS = "_keys"


def time_column(f: Field) -> str:
    return f"_time_{f.wire}"


TRIMMED = "_trimmed"


def parse_strict(messages, fields: list[Field], keep: list[str]):
    """Adds, once each: the message text, its trimmed form, its strict parse,
    its top-level keys, the variant type of each known key and the instant
    of each time key.

    Later projections refer to these columns instead of repeating the work.
    """
    staged = messages.select(*keep, "value", payload_text(F.col("value")).alias(TEXT))
    parsed = staged.select(*keep, "value", TEXT, trim_json_ws(F.col(TEXT)).alias(TRIMMED),
                           strict_struct(F.col(TEXT), fields).alias(PARSED),
                           F.json_object_keys(F.col(TEXT)).alias(KEYS))
    base = [*keep, "value", TEXT, TRIMMED, PARSED, KEYS]
    kinds = parsed.select(*base, *[
        F.schema_of_variant(F.col(PARSED).getField(f.wire)).alias(kind_column(f)) for f in fields])
    kind_cols = [kind_column(f) for f in fields]
    return kinds.select(*base, *kind_cols, *[
        strict_time(F.col(PARSED).getField(f.wire), F.col(kind_column(f))).alias(time_column(f))
        for f in fields if f.is_time])


def strict_reason(fields: list[Field]) -> Column:
    """First reason to reject a parsed message (see ``parse_strict``), else null."""
    value, trimmed, parsed = F.col("value"), F.col(TRIMMED), F.col(PARSED)
    known = F.array(*[F.lit(f.wire) for f in fields])
    unknown = F.size(F.array_except(F.col(KEYS), known)) > 0
    nested = F.lit(False)
    for f in fields:
        nested = nested | F.coalesce(_is_nested(F.col(kind_column(f))), F.lit(False))
    bad_time = F.lit(False)
    for f in fields:
        if f.is_time:
            v = parsed.getField(f.wire)
            bad_time = bad_time | ~(_is_json_null(v) | F.col(time_column(f)).isNotNull())
    malformed = (
        (trimmed == "")
        | ~trimmed.startswith("{")
        | parsed.isNull()
        | parsed.getField(CORRUPT).isNotNull()
    )
    return (
        F.when(value.isNull() | (trimmed == "null"), F.lit("null_message"))
        .when(malformed, F.lit("malformed"))
        .when(unknown, F.lit("unknown_field"))
        .when(nested, F.lit("wrong_type"))
        .when(bad_time, F.lit("bad_time"))
    )


def strict_columns(fields: list[Field]) -> list[Column]:
    """Snake-case columns of a parsed message; meaningful only when accepted."""
    parsed = F.col(PARSED)
    out = []
    for f in fields:
        if f.is_time:
            col = F.col(time_column(f))
        else:
            value = F.try_variant_get(parsed.getField(f.wire), "$", "string")
            kind = F.col(kind_column(f))
            number = kind.startswith("DECIMAL") | kind.isin("FLOAT", "DOUBLE") | ((kind == "BIGINT") & (value == "0"))
            col = as_written(F.col(TEXT), f.wire, value, rewritten=number)
        out.append(col.alias(f.column))
    return out


def is_standard_object(value: Column) -> Column:
    """True when the payload starts with one complete standard JSON object."""
    text = payload_text(value)
    trimmed = trim_json_ws(text)
    parsed = F.from_json(text, T.StructType([T.StructField(CORRUPT, T.StringType())]), STRICT_OPTIONS)
    return (
        value.isNotNull()
        & trimmed.startswith("{")
        & parsed.isNotNull()
        & parsed.getField(CORRUPT).isNull()
    )
