"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigwatch.llm.staging import staged

SLICES = 1024
#: A part of a source counts by its size to this power, so that rare languages are taken more often than common ones
EVENNESS = 0.7


def words_in(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def fill_targets(sizes: list[int], weights: list[float], budget: float, repeats: float) -> list[float]:
    """Shares ``budget`` by weight; no target exceeds ``repeats`` times its size.

    What a full source cannot take is shared again among the others by
    weight, until no target is above its limit.
    """
    targets = [0.0] * len(sizes)
    open_sources = {i for i, s in enumerate(sizes) if s > 0}
    left = budget
    while open_sources:
        unit = left / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if weights[i] * unit >= repeats * sizes[i]}
        for i in full or open_sources:
            targets[i] = repeats * sizes[i] if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_sources -= full
    return targets


def source_targets(sized: DataFrame, weights: list[float], share: float, repeats: int) -> DataFrame:
    """``queue, source_size, target`` per queue, weights dealt to the sources by code point order, null last.

    A source of several queues shares its target among them (see ``mix``).
    Targets depend on every source at once, so the list of queues (one row
    per queue, not per document) is worked out on the driver.  It is
    broadcast up to 10,000 queues and joined by Spark's own choice beyond.
    """
    queues: dict[str, list] = {}
    for row in sized.groupBy("origin", "queue").agg(F.sum("size").alias("n")).orderBy("queue").collect():
        queues.setdefault(row.origin, []).append(row)
    origins = sorted(queues, key=lambda origin: (origin == "", origin.encode()))
    sizes = [sum(row.n for row in queues[origin]) for origin in origins]
    targets = fill_targets(sizes, [weights[i % len(weights)] for i in range(len(origins))], share * sum(sizes), repeats)
    rows = []
    for origin, target in zip(origins, targets, strict=True):
        own = queues[origin]
        parts = [target] if len(own) == 1 else fill_targets([r.n for r in own], [r.n ** EVENNESS for r in own], target, repeats)
        rows += [(r.queue, r.n, float(part)) for r, part in zip(own, parts, strict=True)]
    table = sized.sparkSession.createDataFrame(rows, "queue string, source_size bigint, target double")
    return F.broadcast(table) if len(rows) <= 10_000 else table


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, repeats: int = 2, seed: int = 11,
        parts: str | None = None) -> DataFrame:
    """How often each document goes into a mix, and when.

    Returns ``doc_id, size, source_size, target, taken, finish``.  Each source is
    a queue of its documents in a seeded shuffled order, up to ``repeats``
    times over.  A copy's virtual finish time is the source's words so far
    divided by the source's target.  All queues merged by that time form the
    mix, cut where the total budget of ``share`` times all words is reached:
    at time 1, since the targets add up to the budget.  The copy being served
    at the cut stays if at least half of it was served.  ``taken`` is the
    words taken, repeats counted, and ``finish`` the first copy's time, by
    which a training run orders the mix.

    ``parts`` names a column, such as the language, that splits each source
    into queues.  They share the source's target by their sizes to the power
    0.7, so rare parts gain; ``source_size`` and ``target`` are then the queue's.

    Sources take ``weights`` in turn, in code point order, null last.  A
    null or blank text has size 0 and takes nothing.  Repeated rows queue
    separately.  The same input gives the same mix, and an empty table an
    empty one.
    """
    # a null source or part has the empty name, which no other can have
    origin, part = (F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in ("source", parts or "source"))
    queue = F.to_json(F.array(origin, part)) if parts else origin
    sized = staged(docs.select(F.col("doc_id").cast("bigint"), origin.alias("origin"), queue.alias("queue"),
                               words_in(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sized, weights, share, repeats)
    turned = sized.withColumn("turn", F.xxhash64(F.lit(seed), "doc_id")).withColumn(
        "slice", F.pmod(F.shiftright("turn", 40), F.lit(SLICES)))
    slices = turned.groupBy("queue", "slice").agg(F.sum("size").alias("n"))
    earlier = slices.select("queue", "slice", (F.sum("n").over(
        Window.partitionBy("queue").orderBy("slice")) - F.col("n")).alias("earlier"))
    within = Window.partitionBy("queue", "slice").orderBy("turn", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # a queue's running total: all earlier slices, then the running total within the slice
    served = (turned.withColumn("running", F.sum("size").over(within))
              .join(earlier, ["queue", "slice"]).join(targets, "queue"))
    end = F.col("earlier") + F.col("running")
    copies = sum((F.when(n * F.col("source_size") + end - F.col("size") / 2 <= F.col("target"), 1).otherwise(0)
                  for n in range(repeats)), F.lit(0))
    return served.select("doc_id", "size", "source_size", "target", (copies * F.col("size")).cast("bigint").alias("taken"),
                         F.when(F.col("target") > 0, end / F.col("target")).alias("finish"))


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """The documents taken, range-sorted by virtual finish time over the cluster."""
    return mixed.filter("taken > 0").orderBy("finish", "doc_id")
