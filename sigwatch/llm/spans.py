"""Places of regular-expression matches in a text, with Spark SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,value:string>>"


def match_spans(text: Column, pattern: str, keep: Callable[[Column], Column]) -> Column:
    """Start, end (exclusive, in characters) and value of the leftmost matches that ``keep`` accepts.

    The pieces between matches and the matches themselves, laid end to end,
    give the positions.  A text without a match is not split.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    laid = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {SPANS})").alias("found"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.char_length(part["gap"])
        end = begin + F.coalesce(F.char_length(part["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["value"].isNotNull() & keep(part["value"]),
                                                F.array_append(done["found"], span)).otherwise(done["found"]).alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(laid, start, step, lambda done: done["found"])).otherwise(start["found"])
