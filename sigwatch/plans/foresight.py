"""Jobs that show how well signals foreshadow a client's bankruptcy.

Texts are compared exactly and repeated signals change nothing in the
survival table.  Per-client ordered work runs in time ranges (see
``operators.ordered``) or on one row per client and day, so a client that
holds a large share of all signals does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigwatch.functions import times
from sigwatch.operators import approval, ordered
from sigwatch.sources.tables import read_signals

BANKRUPTCY = "BANKRUPTCY"
DAY_MICROS = times.DAY_MS * 1000


def waits_for_bankruptcy(signals: DataFrame) -> DataFrame:
    """``kind_event, day, ended``: for each client and kind of signal, the complete days from its
    first such signal to the client's next bankruptcy, or to the end of the table if none came."""
    timed = signals.where("id_client IS NOT NULL AND kind_event IS NOT NULL AND date_create IS NOT NULL").select(
        "id_client", "kind_event", F.unix_micros("date_create").alias("at"))
    starts = timed.where(F.col("kind_event") != BANKRUPTCY).groupBy("id_client", "kind_event").agg(F.min("at").alias("at"))
    ends = timed.where(F.col("kind_event") == BANKRUPTCY).select("id_client", "at", F.lit(None).cast("string").alias("kind_event"))
    # looking back from the end, the nearest later bankruptcy is a running maximum
    moments = starts.unionByName(ends).groupBy("id_client", (-F.col("at")).alias("back")).agg(
        F.collect_set("kind_event").alias("kinds"),
        F.max(F.when(F.col("kind_event").isNull(), -F.col("at"))).alias("end_back"))
    found = ordered.running_max(moments, ["id_client"], "back", ordered.number_bucket(F.col("back"), DAY_MICROS),
                                "end_back", "next_back").select("back", "next_back", F.explode("kinds").alias("kind_event"))
    last = timed.agg(F.max("at")).scalar()
    length = F.coalesce(-F.col("next_back"), last) + F.col("back")
    return found.select("kind_event", F.floor(length / F.lit(DAY_MICROS)).cast("int").alias("day"),
                        F.col("next_back").isNotNull().alias("ended"))


def survival(waits: DataFrame) -> DataFrame:
    """The product-limit estimate per kind from counts per day; waits cut off at the end count as at risk."""
    daily = waits.groupBy("kind_event", "day").agg(F.count(F.lit(1)).alias("_n"), F.count_if("ended").alias("bankruptcies"))
    # one row per kind and day from here on, however many clients there are
    kind = Window.partitionBy("kind_event")
    at_risk = daily.withColumn("at_risk", F.sum("_n").over(kind.orderBy(F.desc("day")))).where("bankruptcies > 0")
    stays = F.product(1 - F.col("bankruptcies") / F.col("at_risk")).over(
        kind.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("kind_event", "day", "at_risk", "bankruptcies", stays.alias("survival"))


def bankruptcy_free_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Per kind of signal, the share of clients still free of bankruptcy after so many days."""
    return survival(waits_for_bankruptcy(read_signals(spark, folder)))


BANKRUPTCY_FREE_SURVIVAL_SQL = """
WITH timed AS (
  SELECT id_client, kind_event, date_create FROM problem_signals
  WHERE id_client IS NOT NULL AND kind_event IS NOT NULL AND date_create IS NOT NULL),
starts AS (SELECT id_client, kind_event, min(date_create) AS started FROM timed WHERE kind_event <> 'BANKRUPTCY' GROUP BY ALL),
waits AS (
  SELECT s.kind_event, s.started, min(b.date_create) AS ended
  FROM starts s LEFT JOIN (SELECT * FROM timed WHERE kind_event = 'BANKRUPTCY') b
    ON b.id_client = s.id_client AND b.date_create >= s.started
  GROUP BY s.id_client, s.kind_event, s.started),
days AS (
  SELECT kind_event, ended IS NOT NULL AS bankrupt, CAST((epoch_us(coalesce(ended, (SELECT max(date_create) FROM timed)))
         - epoch_us(started)) // 86400000000 AS INTEGER) AS day FROM waits),
rows AS (
  SELECT kind_event, day, count(*) FILTER (WHERE bankrupt) AS bankruptcies,
         CAST(sum(count(*)) OVER (PARTITION BY kind_event ORDER BY day DESC) AS BIGINT) AS at_risk
  FROM days GROUP BY kind_event, day)
SELECT kind_event, day, at_risk, bankruptcies,
       product(1 - bankruptcies / at_risk) OVER (PARTITION BY kind_event ORDER BY day) AS survival
FROM rows WHERE bankruptcies > 0
"""

HORIZON_DAYS = 30


def alert_backtest(signals: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """What each alert threshold would have raised and announced; see ``alert_threshold_backtest``."""
    day = F.unix_date(times.business_date(F.col("date_create")))
    days = signals.where("id_client IS NOT NULL AND date_create IS NOT NULL").groupBy("id_client", day.alias("day")).agg(
        F.count_if(~approval.is_auto(F.col("type_event"))).alias("size"),
        F.coalesce(F.max(F.col("kind_event") == BANKRUPTCY), F.lit(False)).alias("bankrupt"))
    # one row per client and day: a client's window never holds more rows than the calendar has days
    client = Window.partitionBy("id_client").orderBy("day")
    seen = days.select(
        "day", "size", "bankrupt",
        F.coalesce(F.max("bankrupt").over(client.rangeBetween(1, horizon)), F.lit(False)).alias("followed"),
        F.coalesce(F.max("size").over(client.rangeBetween(-horizon, -1)), F.lit(0)).alias("size_before"))
    latest = signals.where("id_client IS NOT NULL").agg(F.max(day)).scalar()
    open_end = ~F.col("followed") & (F.col("day") + horizon > latest)
    zero = F.lit(0)
    sized = seen.select(F.col("size").alias("threshold"), F.lit(1).alias("alerts"), F.col("followed").cast("int").alias("followed"),
                        open_end.cast("int").alias("undecided"), zero.alias("announced"), F.col("bankrupt").cast("int").alias("bankruptcies"))
    announced = seen.where("bankrupt").select(F.col("size_before").alias("threshold"), zero.alias("alerts"), zero.alias("followed"),
                                              zero.alias("undecided"), F.lit(1).alias("announced"), zero.alias("bankruptcies"))
    names = ["alerts", "followed", "undecided", "announced"]
    by_size = sized.unionByName(announced).groupBy("threshold").agg(*[F.sum(c).alias(c) for c in [*names, "bankruptcies"]])
    # few rows are left: n signals make at most about sqrt(2n) different sizes
    above = Window.orderBy(F.desc("threshold"))
    summed = by_size.select("threshold", *[F.sum(c).over(above).alias(c) for c in names],
                            F.sum("bankruptcies").over(Window.partitionBy()).alias("bankruptcies"),
                            F.lead("threshold").over(above).alias("below")).where("threshold > 0")
    # thresholds between two sizes raise the alerts of the larger one
    steps = F.sequence(F.coalesce(F.greatest("below", F.lit(0)), F.lit(0)) + 1, F.col("threshold"))
    return summed.select(F.explode(steps).alias("threshold"), *names, "bankruptcies")


def alert_threshold_backtest(spark: SparkSession, folder: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per threshold of the daily client alerts: alerts raised, how many a bankruptcy followed within
    ``horizon`` days, and how many of all bankruptcies an alert announced."""
    return alert_backtest(read_signals(spark, folder), horizon)


ALERT_THRESHOLD_BACKTEST_SQL = """
WITH days AS (
  SELECT id_client, CAST(date_create AT TIME ZONE 'Europe/Moscow' AS DATE) AS day,
         count(*) FILTER (WHERE type_event IS DISTINCT FROM 'AUTO') AS size,
         count(*) FILTER (WHERE kind_event = 'BANKRUPTCY') > 0 AS bankrupt
  FROM problem_signals WHERE id_client IS NOT NULL AND date_create IS NOT NULL GROUP BY 1, 2),
judged AS (
  SELECT *, EXISTS (FROM days b WHERE b.id_client = d.id_client AND b.bankrupt AND b.day - d.day BETWEEN 1 AND 30) AS followed,
         (SELECT max(a.size) FROM days a WHERE a.id_client = d.id_client AND d.day - a.day BETWEEN 1 AND 30) AS size_before
  FROM days d)
SELECT threshold, count(*) FILTER (WHERE size >= threshold) AS alerts,
       count(*) FILTER (WHERE size >= threshold AND followed) AS followed,
       count(*) FILTER (WHERE size >= threshold AND NOT followed AND day + 30 > (SELECT max(day) FROM days)) AS undecided,
       count(*) FILTER (WHERE bankrupt AND size_before >= threshold) AS announced,
       count(*) FILTER (WHERE bankrupt) AS bankruptcies
FROM judged, (SELECT unnest(range(1, (SELECT max(size) + 1 FROM days))) AS threshold) GROUP BY threshold
"""
