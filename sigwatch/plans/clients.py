"""Jobs over the raw signals: client profiles, time lines, episodes and mixes.

Clients are compared as exact text.  Per-client ordered work (time lines,
episodes, lawsuit look-back) first collapses repeated rows to one row per
(client, time) and then runs in time buckets (see ``operators.ordered``),
so one client holding a large share of all signals does not end up in a
single task.  Counts are partial aggregates, combined before the shuffle.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigwatch.functions import times
from sigwatch.operators import approval, ordered
from sigwatch.session import share_package
from sigwatch.sources.tables import read_signals, read_table

BUCKET_MS = times.HOUR_MS


def _signals(spark, folder):
    return read_signals(spark, folder)


def _timed(signals: DataFrame) -> DataFrame:
    return signals.where(F.col("id_client").isNotNull() & F.col("date_create").isNotNull())


def unknown_pairs(signals: DataFrame, kinds: DataFrame) -> DataFrame:
    # the taxonomy is a dimension table; Spark broadcasts it when its size allows
    known = kinds.select("type_event", "kind_event")
    unknown = signals.join(known, ["type_event", "kind_event"], "left_anti")
    return unknown.groupBy("type_event", "kind_event").agg(F.count(F.lit(1)).alias("rows"))


def unknown_type_or_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Raw signals whose type and kind are not a known pair of the taxonomy."""
    return unknown_pairs(_signals(spark, folder), read_table(spark, folder, "signal_kinds"))


@F.pandas_udf(T.StringType())
def normal_client_id(ids: pd.Series) -> pd.Series:
    """Unicode NFKC form with surrounding white space removed."""
    return ids.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).strip())


def id_variants(signals: DataFrame) -> DataFrame:
    # one row per distinct raw text before the Python helper sees it
    raw = signals.where(F.col("id_client").isNotNull()).groupBy("id_client").agg(F.count(F.lit(1)).alias("_n"))
    normal = raw.withColumn("normal_id", normal_client_id(F.col("id_client")))
    grouped = normal.groupBy("normal_id").agg(
        F.array_sort(F.collect_list("id_client")).alias("variants"), F.sum("_n").cast("bigint").alias("rows"))
    return grouped.where(F.size("variants") >= 2)


def client_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Client ids written in several ways that normalize to the same text."""
    share_package(spark)
    return id_variants(_signals(spark, folder))


def client_signal_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: volume, automatic versus reviewed, bankruptcies, first and last signal."""
    auto = approval.is_auto(F.col("type_event"))
    return _signals(spark, folder).groupBy("id_client").agg(
        F.count(F.lit(1)).alias("signals"),
        F.count_if(auto).alias("auto_signals"),
        F.count_if(~auto).alias("reviewed_signals"),
        F.count_if(F.coalesce(F.col("kind_event") == "BANKRUPTCY", F.lit(False))).alias("bankruptcies"),
        F.count_distinct("kind_event").alias("distinct_kinds"),
        F.min("date_create").alias("first_signal"),
        F.max("date_create").alias("last_signal"),
    )


def auto_share_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Per client, the share of its signals approved without review."""
    rows = _signals(spark, folder).where(F.col("id_client").isNotNull())
    out = rows.groupBy("id_client").agg(
        F.count(F.lit(1)).alias("signals"), F.count_if(approval.is_auto(F.col("type_event"))).alias("auto_signals"))
    return out.withColumn("auto_share", F.col("auto_signals") / F.col("signals"))


def hot_clients(spark: SparkSession, folder: str, min_share: float = 0.05) -> DataFrame:
    """Clients holding at least ``min_share`` of all signals."""
    signals = _signals(spark, folder)
    total = signals.agg(F.count(F.lit(1))).scalar()
    counts = signals.where(F.col("id_client").isNotNull()).groupBy("id_client").agg(
        F.count(F.lit(1)).alias("signals"))
    return (counts.withColumn("share", F.col("signals") / total)
            .where(F.col("share") >= F.lit(min_share)))


def distinct_clients_per_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of different clients per kind of signal."""
    return _signals(spark, folder).groupBy("kind_event").agg(
        F.count_distinct("id_client").alias("clients"), F.count(F.lit(1)).alias("signals"))


LOOKBACK_DAYS = 90


def preceded_by(signals: DataFrame, earlier_kinds: list[str], later_kinds: list[str], days: int) -> DataFrame:
    """Signals of ``later_kinds`` with a signal of ``earlier_kinds`` of the same
    client at or before them and at most ``days`` days earlier.

    One row per distinct (client, later time), with the latest such earlier time.
    """
    rows = _timed(signals).where(F.col("kind_event").isin(*earlier_kinds, *later_kinds))
    per_time = rows.groupBy("id_client", "date_create").agg(
        F.max(F.when(F.col("kind_event").isin(*earlier_kinds), F.col("date_create"))).alias("_earlier"),
        F.max(F.col("kind_event").isin(*later_kinds)).alias("_later"),
    )
    latest = ordered.running_max(per_time, ["id_client"], "date_create",
                                 ordered.time_bucket(F.col("date_create"), BUCKET_MS), "_earlier", "earlier_time")
    gap = times.instant_diff_seconds(F.col("date_create"), F.col("earlier_time"))
    found = latest.where(F.col("_later") & F.col("earlier_time").isNotNull() & (gap <= days * 86400))
    return found.select("id_client", F.col("date_create").alias("later_time"), "earlier_time",
                        (gap / 86400.0).alias("days_between"))


def lawsuit_then_bankruptcy(signals: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    found = preceded_by(signals, ["LAW_SUITS"], ["BANKRUPTCY"], lookback_days)
    return found.select("id_client", F.col("later_time").alias("bankruptcy_time"),
                        F.col("earlier_time").alias("lawsuit_time"), "days_between")


def bankruptcy_after_lawsuit(spark: SparkSession, folder: str) -> DataFrame:
    """Bankruptcy signals preceded by a lawsuit of the same client within 90 days."""
    return lawsuit_then_bankruptcy(_signals(spark, folder))


WATCH_DAYS = 30
WATCH_KINDS = ["ACCOUNT_LOCK", "SUPPLIER_LOSS"]


def watchlist(signals: DataFrame, days: int = WATCH_DAYS) -> DataFrame:
    found = preceded_by(signals, ["LAW_SUITS"], WATCH_KINDS, days)
    return found.groupBy("id_client").agg(
        F.count(F.lit(1)).alias("flagged_signals"),
        F.min("later_time").alias("first_flagged"),
        F.max("later_time").alias("last_flagged"),
        F.min("days_between").alias("closest_days"),
    )


def client_watchlist(spark: SparkSession, folder: str, days: int = WATCH_DAYS) -> DataFrame:
    """Clients whose lawsuit was followed within ``days`` by a locked account or supplier loss."""
    return watchlist(_signals(spark, folder), days)


def transitions(signals: DataFrame) -> DataFrame:
    """Counts of one kind directly following another in a client's signals,
    ordered by time and then kind; repeated signals follow themselves."""
    rows = _timed(signals).where(F.col("kind_event").isNotNull())
    per_key = rows.groupBy("id_client", "date_create", "kind_event").agg(F.count(F.lit(1)).alias("_n"))
    keyed = per_key.withColumn("_order", F.struct("date_create", "kind_event"))
    prev = ordered.previous_and_before(keyed, ["id_client"], "_order",
                                       ordered.time_bucket(F.col("date_create"), BUCKET_MS))
    between = prev.where(F.col("prev").isNotNull()).select(
        F.col("prev.kind_event").alias("kind_from"), F.col("kind_event").alias("kind_to"), F.lit(1).alias("_n"))
    repeats = per_key.where(F.col("_n") > 1).select(
        F.col("kind_event").alias("kind_from"), F.col("kind_event").alias("kind_to"), (F.col("_n") - 1).alias("_n"))
    return between.unionByName(repeats).groupBy("kind_from", "kind_to").agg(
        F.sum("_n").cast("bigint").alias("transitions"))


def kind_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often each kind of signal directly follows another for the same client."""
    return transitions(_signals(spark, folder))


def timeline(signals: DataFrame) -> DataFrame:
    rows = _timed(signals)
    per_time = rows.groupBy("id_client", "date_create").agg(F.count(F.lit(1)).alias("_n"))
    ranked = ordered.previous_and_before(per_time, ["id_client"], "date_create",
                                         ordered.time_bucket(F.col("date_create"), BUCKET_MS), "_n")
    ranked = ranked.select("id_client", "date_create", (F.col("before") + 1).alias("seq"),
                           times.instant_diff_millis(F.col("date_create"), F.col("prev")).alias("gap_ms"))
    return rows.select("id_client", "date_create", "type_event", "kind_event").join(
        ranked, ["id_client", "date_create"]).select(
        "id_client", "date_create", "type_event", "kind_event", "seq", "gap_ms")


def client_signal_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's signals in time order, with rank and gap since the previous one."""
    return timeline(_signals(spark, folder))


def rolling_counts(signals: DataFrame, days: int = 7) -> DataFrame:
    rows = _timed(signals)
    daily = rows.groupBy("id_client", times.business_date(F.col("date_create")).alias("day")).agg(
        F.count(F.lit(1)).alias("signals_day"))
    # after the daily pre-aggregation a client has at most one row per day
    w = Window.partitionBy("id_client").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("signals_7d", F.sum("signals_day").over(w))


def rolling_7day_client_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's signals over the trailing seven days, for every day it had one."""
    return rolling_counts(_signals(spark, folder))


def top_clients(signals: DataFrame, k: int = 10) -> DataFrame:
    counts = signals.where(F.col("id_client").isNotNull()).groupBy("id_client").agg(
        F.count(F.lit(1)).alias("signals"))
    # the k-th largest count, from a per-partition top-k merge
    cut = counts.orderBy(F.col("signals").desc()).limit(k).agg(F.min("signals")).scalar()
    top = counts.where(F.col("signals") >= cut)
    # ranks are worked out per different count, at most k of them, however many clients tie
    above = Window.orderBy(F.col("signals").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = top.groupBy("signals").agg(F.count(F.lit(1)).alias("tied")).select(
        "signals", (F.coalesce(F.sum("tied").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return top.join(ranks, "signals").select("rank", "id_client", "signals")


def top_clients_by_signals(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` clients with the most signals, ties at the cut included."""
    return top_clients(_signals(spark, folder), k)


def hourly_profile(signals: DataFrame) -> DataFrame:
    rows = signals.where(F.col("date_create").isNotNull())
    local = times.instant_to_business(F.col("date_create"))
    return rows.groupBy((F.weekday(local) + 1).cast("int").alias("weekday"), F.hour(local).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("signals"), F.count_if(approval.is_auto(F.col("type_event"))).alias("auto_signals"))


def hourly_signal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Signals by weekday and hour of Moscow time."""
    return hourly_profile(_signals(spark, folder))


def new_clients_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Clients per month whose first signal fell in it."""
    firsts = _timed(_signals(spark, folder)).groupBy("id_client").agg(F.min("date_create").alias("_first"))
    return firsts.groupBy(times.business_month(F.col("_first")).alias("month")).agg(
        F.count(F.lit(1)).alias("new_clients"))


def cooccurrence(signals: DataFrame) -> DataFrame:
    rows = _timed(signals).where(F.col("kind_event").isNotNull())
    client_days = rows.groupBy("id_client", times.business_date(F.col("date_create")).alias("day")).agg(
        F.array_sort(F.collect_set("kind_event")).alias("_kinds"))
    # client-days sharing a kind set are counted once per set before pairing
    sets = client_days.where(F.size("_kinds") >= 2).groupBy("_kinds").agg(F.count(F.lit(1)).alias("_n"))
    pairs = F.flatten(F.transform(
        "_kinds", lambda x, i: F.transform(F.slice("_kinds", i + 2, F.size("_kinds")),
                                           lambda y: F.struct(x.alias("kind_a"), y.alias("kind_b")))))
    exploded = sets.select(F.explode(pairs).alias("_p"), "_n")
    return exploded.groupBy(F.col("_p.kind_a").alias("kind_a"), F.col("_p.kind_b").alias("kind_b")).agg(
        F.sum("_n").cast("bigint").alias("client_days"))


def kind_cooccurrence_same_day(spark: SparkSession, folder: str) -> DataFrame:
    """How often two different kinds hit the same client on the same day."""
    return cooccurrence(_signals(spark, folder))


def volume_anomalies(signals: DataFrame, k_sd: float = 3.0) -> DataFrame:
    rows = signals.where(F.col("kind_event").isNotNull() & F.col("date_create").isNotNull())
    daily = rows.groupBy("kind_event", times.business_date(F.col("date_create")).alias("day")).agg(
        F.count(F.lit(1)).alias("signals"))
    per_kind = Window.partitionBy("kind_event")
    stats = daily.withColumns({"mean": F.avg("signals").over(per_kind),
                               "sd": F.stddev_pop("signals").over(per_kind)})
    return stats.where((F.col("sd") > 0) & (F.abs(F.col("signals") - F.col("mean")) > k_sd * F.col("sd"))).select(
        "kind_event", "day", "signals", "mean", "sd")


def daily_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a kind's signal count was more than three deviations from its mean."""
    return volume_anomalies(_signals(spark, folder))


QUIET_MS = times.DAY_MS


def sessions(signals: DataFrame, quiet_ms: int = QUIET_MS) -> DataFrame:
    rows = _timed(signals)
    per_kind = rows.groupBy("id_client", "date_create", "kind_event").agg(F.count(F.lit(1)).alias("_n"))
    per_time = per_kind.groupBy("id_client", "date_create").agg(F.sum("_n").alias("_n"))
    bucket = ordered.time_bucket(F.col("date_create"), BUCKET_MS)
    prev = ordered.previous_and_before(per_time, ["id_client"], "date_create", bucket, "_n")
    gap = times.instant_diff_millis(F.col("date_create"), F.col("prev"))
    starts = prev.withColumn("_start", F.when(F.col("prev").isNull() | (gap > quiet_ms), F.col("date_create")))
    labelled = ordered.running_max(starts, ["id_client"], "date_create", bucket, "_start", "session_start")
    tagged = per_kind.join(labelled.select("id_client", "date_create", "session_start"), ["id_client", "date_create"])
    return tagged.groupBy("id_client", "session_start").agg(
        F.max("date_create").alias("session_end"),
        F.sum("_n").cast("bigint").alias("signals"),
        F.count_distinct("kind_event").alias("kinds"),
    )


def client_signal_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's signals grouped into episodes split by quiet days."""
    return sessions(_signals(spark, folder))


UNKNOWN_TYPE_OR_KIND_SQL = """
SELECT s.type_event, s.kind_event, count(*) AS rows
FROM problem_signals s
WHERE NOT EXISTS (SELECT 1 FROM signal_kinds k WHERE k.type_event = s.type_event AND k.kind_event = s.kind_event)
GROUP BY 1, 2
"""

CLIENT_SIGNAL_SUMMARY_SQL = """
SELECT id_client, count(*) AS signals,
       count(*) FILTER (WHERE type_event IS NOT DISTINCT FROM 'AUTO') AS auto_signals,
       count(*) FILTER (WHERE type_event IS DISTINCT FROM 'AUTO') AS reviewed_signals,
       count(*) FILTER (WHERE kind_event = 'BANKRUPTCY') AS bankruptcies,
       count(DISTINCT kind_event) AS distinct_kinds, min(date_create) AS first_signal, max(date_create) AS last_signal
FROM problem_signals GROUP BY id_client
"""

AUTO_SHARE_BY_CLIENT_SQL = """
SELECT id_client, count(*) AS signals, count(*) FILTER (WHERE type_event = 'AUTO') AS auto_signals,
       (count(*) FILTER (WHERE type_event = 'AUTO')) / count(*) AS auto_share
FROM problem_signals WHERE id_client IS NOT NULL GROUP BY id_client
"""

HOT_CLIENTS_SQL = """
SELECT id_client, count(*) AS signals, count(*) / (SELECT count(*) FROM problem_signals) AS share
FROM problem_signals WHERE id_client IS NOT NULL GROUP BY id_client
HAVING count(*) / (SELECT count(*) FROM problem_signals) >= 0.05
"""

DISTINCT_CLIENTS_PER_KIND_SQL = """
SELECT kind_event, count(DISTINCT id_client) AS clients, count(*) AS signals FROM problem_signals GROUP BY kind_event
"""

BANKRUPTCY_AFTER_LAWSUIT_SQL = """
SELECT b.id_client, b.date_create AS bankruptcy_time, max(l.date_create) AS lawsuit_time,
       (epoch_us(b.date_create) - epoch_us(max(l.date_create))) / 86400e6 AS days_between
FROM (SELECT DISTINCT id_client, date_create FROM problem_signals
      WHERE kind_event = 'BANKRUPTCY' AND id_client IS NOT NULL AND date_create IS NOT NULL) b
JOIN (SELECT id_client, date_create FROM problem_signals
      WHERE kind_event = 'LAW_SUITS' AND id_client IS NOT NULL AND date_create IS NOT NULL) l
  ON l.id_client = b.id_client AND l.date_create <= b.date_create
 AND epoch_us(b.date_create) - epoch_us(l.date_create) <= 90 * 86400e6
GROUP BY 1, 2
"""

CLIENT_WATCHLIST_SQL = """
SELECT id_client, count(*) AS flagged_signals, min(later_time) AS first_flagged, max(later_time) AS last_flagged,
       min(days_between) AS closest_days FROM (
  SELECT b.id_client, b.date_create AS later_time,
         (epoch_us(b.date_create) - epoch_us(max(l.date_create))) / 86400e6 AS days_between
  FROM (SELECT DISTINCT id_client, date_create FROM problem_signals
        WHERE kind_event IN ('ACCOUNT_LOCK', 'SUPPLIER_LOSS') AND id_client IS NOT NULL AND date_create IS NOT NULL) b
  JOIN (SELECT id_client, date_create FROM problem_signals
        WHERE kind_event = 'LAW_SUITS' AND id_client IS NOT NULL AND date_create IS NOT NULL) l
    ON l.id_client = b.id_client AND l.date_create <= b.date_create
   AND epoch_us(b.date_create) - epoch_us(l.date_create) <= 30 * 86400e6
  GROUP BY 1, 2)
GROUP BY id_client
"""

KIND_TRANSITIONS_SQL = """
SELECT kind_from, kind_event AS kind_to, count(*) AS transitions FROM (
  SELECT kind_event, lag(kind_event) OVER (PARTITION BY id_client ORDER BY date_create, kind_event) AS kind_from
  FROM problem_signals WHERE id_client IS NOT NULL AND date_create IS NOT NULL AND kind_event IS NOT NULL)
WHERE kind_from IS NOT NULL GROUP BY 1, 2
"""

CLIENT_SIGNAL_TIMELINE_SQL = """
SELECT id_client, date_create, type_event, kind_event,
       rank() OVER (PARTITION BY id_client ORDER BY date_create) AS seq,
       epoch_ms(date_create) - epoch_ms(max(date_create) OVER (PARTITION BY id_client ORDER BY date_create
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) AS gap_ms
FROM problem_signals WHERE id_client IS NOT NULL AND date_create IS NOT NULL
"""

ROLLING_7DAY_CLIENT_COUNTS_SQL = """
SELECT id_client, day, signals_day,
       sum(signals_day) OVER (PARTITION BY id_client ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
           AS signals_7d
FROM (SELECT id_client, CAST(timezone('Europe/Moscow', date_create) AS DATE) AS day, count(*) AS signals_day
      FROM problem_signals WHERE id_client IS NOT NULL AND date_create IS NOT NULL GROUP BY 1, 2)
"""

TOP_CLIENTS_BY_SIGNALS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, id_client, signals FROM (
  SELECT id_client, count(*) AS signals, rank() OVER (ORDER BY count(*) DESC) AS rank
  FROM problem_signals WHERE id_client IS NOT NULL GROUP BY id_client) WHERE rank <= 10
"""

HOURLY_SIGNAL_PROFILE_SQL = """
SELECT CAST(isodow(timezone('Europe/Moscow', date_create)) AS INTEGER) AS weekday,
       CAST(hour(timezone('Europe/Moscow', date_create)) AS INTEGER) AS hour,
       count(*) AS signals, count(*) FILTER (WHERE type_event = 'AUTO') AS auto_signals
FROM problem_signals WHERE date_create IS NOT NULL GROUP BY 1, 2
"""

NEW_CLIENTS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', timezone('Europe/Moscow', f)) AS DATE) AS month, count(*) AS new_clients
FROM (SELECT id_client, min(date_create) AS f FROM problem_signals
      WHERE id_client IS NOT NULL AND date_create IS NOT NULL GROUP BY 1)
GROUP BY 1
"""

KIND_COOCCURRENCE_SAME_DAY_SQL = """
WITH d AS (SELECT DISTINCT id_client, CAST(timezone('Europe/Moscow', date_create) AS DATE) AS day, kind_event
           FROM problem_signals WHERE id_client IS NOT NULL AND kind_event IS NOT NULL AND date_create IS NOT NULL)
SELECT a.kind_event AS kind_a, b.kind_event AS kind_b, count(*) AS client_days
FROM d a JOIN d b ON a.id_client = b.id_client AND a.day = b.day AND a.kind_event < b.kind_event
GROUP BY 1, 2
"""

DAILY_VOLUME_ANOMALIES_SQL = """
SELECT kind_event, day, signals, mean, sd FROM (
  SELECT kind_event, day, signals, avg(signals) OVER (PARTITION BY kind_event) AS mean,
         stddev_pop(signals) OVER (PARTITION BY kind_event) AS sd
  FROM (SELECT kind_event, CAST(timezone('Europe/Moscow', date_create) AS DATE) AS day, count(*) AS signals
        FROM problem_signals WHERE kind_event IS NOT NULL AND date_create IS NOT NULL GROUP BY 1, 2))
WHERE sd > 0 AND abs(signals - mean) > 3 * sd
"""

CLIENT_SIGNAL_SESSIONS_SQL = """
WITH r AS (SELECT id_client, date_create, kind_event FROM problem_signals
           WHERE id_client IS NOT NULL AND date_create IS NOT NULL),
t AS (SELECT id_client, date_create,
             lag(date_create) OVER (PARTITION BY id_client ORDER BY date_create) AS prev
      FROM (SELECT DISTINCT id_client, date_create FROM r)),
s AS (SELECT id_client, date_create,
             max(CASE WHEN prev IS NULL OR epoch_ms(date_create) - epoch_ms(prev) > 86400000 THEN date_create END)
                 OVER (PARTITION BY id_client ORDER BY date_create) AS session_start
      FROM t)
SELECT r.id_client, s.session_start, max(r.date_create) AS session_end, count(*) AS signals,
       count(DISTINCT r.kind_event) AS kinds
FROM r JOIN s USING (id_client, date_create) GROUP BY 1, 2
"""


def monthly_exposure(signals: DataFrame) -> DataFrame:
    """Per client, month and kind: signals in the month and in the one before it."""
    counts = (signals.where(F.col("id_client").isNotNull() & F.col("date_create").isNotNull())
              .groupBy("id_client", F.trunc(times.business_date(F.col("date_create")), "month").alias("month"), "kind_event")
              .agg(F.count(F.lit(1)).alias("n")))
    latest = counts.agg(F.max("month")).scalar()
    # each count is seen from its own month and from the next
    views = F.array(F.struct(F.col("month").alias("month"), F.col("n").alias("now"), F.lit(0).cast("bigint").alias("before")),
                    F.struct(F.add_months("month", 1).alias("month"), F.lit(0).cast("bigint").alias("now"), F.col("n").alias("before")))
    seen = counts.select("id_client", "kind_event", F.inline(views)).where(F.col("month") <= latest)
    return (seen.groupBy("id_client", "month", "kind_event")
            .agg(F.sum("now").alias("signals"), F.sum("before").alias("previous_signals"))
            .withColumn("change", F.col("signals") - F.col("previous_signals")))


def client_monthly_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's signals per month and kind, with the change from the previous month."""
    return monthly_exposure(_signals(spark, folder))


CLIENT_MONTHLY_EXPOSURE_SQL = """
WITH counted AS (
  SELECT id_client, CAST(date_trunc('month', timezone('Europe/Moscow', date_create::TIMESTAMPTZ)) AS DATE) AS month,
         kind_event, count(*) AS n
  FROM problem_signals WHERE id_client IS NOT NULL AND date_create IS NOT NULL GROUP BY ALL),
seen AS (
  SELECT id_client, month, kind_event, n AS signals, 0 AS previous_signals FROM counted
  UNION ALL
  SELECT id_client, CAST(month + INTERVAL 1 MONTH AS DATE), kind_event, 0, n FROM counted)
SELECT id_client, month, kind_event, CAST(sum(signals) AS BIGINT) AS signals,
       CAST(sum(previous_signals) AS BIGINT) AS previous_signals, CAST(sum(signals) - sum(previous_signals) AS BIGINT) AS change
FROM seen WHERE month <= (SELECT max(month) FROM counted) GROUP BY id_client, month, kind_event
"""
