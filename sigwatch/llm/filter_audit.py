"""How filters on documents interact: what each removes in every order they may run in.

Each document gets a bit for each filter it fails.  After that only the
counts of bit combinations matter, so all orders are read from a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigwatch.llm.staging import staged
from sigwatch.session import map_arrow

#: A: under 100 words; B: under 80% different words; C: over 10% capitals; D: markup characters; E: repeats a text.
FILTERS = "ABCDE"
CAPITALS, MARKUP = bytes(range(ord("A"), ord("Z") + 1)), b"#$%&*|"


def failures(text: str | None) -> int:
    """One bit for each of the filters A to D that the text fails."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    failed = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text or ""),
              len(data.translate(None, MARKUP)) < len(data))
    return sum(1 << i for i, fails in enumerate(failed) if fails)


def repeated_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` of every document whose text equals that of a smaller ``doc_id``; null reads as empty.

    Texts meet by hash and are then compared whole.  One holder stands for
    each repeated text, so a text with many copies costs one comparison a copy.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    hashed = texts.select("doc_id", F.md5("text").alias("hash"), "text")
    firsts = (hashed.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
              .filter("last_id > first_id").select("hash", "first_id"))
    # both right sides grow with the corpus, so neither join may broadcast them
    alike = staged(hashed.join(firsts.hint("merge"), "hash"), "texts-alike")
    holders = alike.filter("doc_id = first_id").select(F.col("hash").alias("key"), F.col("text").alias("held"))
    same = (F.col("hash") == F.col("key")) & (F.col("text") == F.col("held"))
    return alike.filter("doc_id > first_id").join(holders.hint("merge"), same, "left_semi").select("doc_id")


def failure_combinations(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, n, good, toxic``: documents by language and by the set of filters they fail."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = np.array([failures(t.as_py()) for t in batch.column("text")], np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(masks)], ["doc_id", "part", "mask"])

    columns = ["doc_id", "part", "mask", "good", "toxic"]
    none, no = F.lit(None).cast("string").alias("part"), F.lit(False)
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), "text")
    judged = texts.transform(map_arrow, judge, "doc_id bigint, part string, mask int")
    repeats = repeated_texts(docs).select("doc_id", none, F.lit(1 << FILTERS.index("E")).alias("mask"))
    marks = labels.select(F.col("doc_id").cast("bigint"), none, F.lit(0).alias("mask"),
                          F.coalesce(F.col("quality") == 1, no).alias("good"), F.coalesce(F.col("toxic") == 1, no).alias("toxic"))
    failed = judged.unionByName(repeats).withColumns({"good": no, "toxic": no}).select(columns).unionByName(marks)
    by_doc = failed.groupBy("doc_id").agg(F.min("part").alias("part"), F.bit_or("mask").alias("mask"),
                                          F.max("good").alias("good"), F.max("toxic").alias("toxic")).filter("part IS NOT NULL")
    return by_doc.groupBy("part", "mask").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, by language.

    Reads ``doc_id, text, lang`` of ``docs`` and ``doc_id, quality, toxic`` of
    ``labels``.  Returns for every ``part`` (a language; null and empty are one
    part), ``filter_order`` and ``step``: documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (they fail its filter but went earlier),
    ``unique_fails`` (they fail its filter only), ``good_lost`` and ``toxic_lost``
    among those removed, and ``shapley``, what its filter removes over all orders.

    A null text is read as empty.  Rows without a ``doc_id`` are left out, and
    rows that repeat one count as one document that fails what any of them
    fails.  An empty table gives an empty result.
    """
    found = staged(failure_combinations(docs, labels), "failure-combinations")
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = found.select("*", F.explode(orders).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    # the mask as the order's own text: 1 where the filter at that place fails the document
    fails = F.transform(F.split("filter_order", ""), lambda letter: F.col("mask").bitwiseAND(
        F.call_function("shiftleft", F.lit(1), F.ascii(letter) - ord("A"))) != 0)
    first = F.coalesce(F.nullif(F.array_position(fails, True), F.lit(0)), F.lit(len(FILTERS) + 1))
    own = F.element_at(fails, F.col("step"))

    def counted(condition: Column, count: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0)).cast("bigint")

    placed = steps.withColumns({"first": first, "own": own, "others": F.size(F.filter(fails, lambda f: f)) > 1})
    here = F.col("first") == F.col("step")
    report = placed.groupBy("part", "filter_order", "step").agg(
        counted(F.col("first") > F.col("step")).alias("kept"), counted(here).alias("removed"),
        counted(F.col("own") & ~here).alias("redundant"), counted(F.col("own") & ~F.col("others")).alias("unique_fails"),
        counted(here, "good").alias("good_lost"), counted(here, "toxic").alias("toxic_lost"))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    return report.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))
