"""Jobs over the two stored approved-signal tables (warehouse and audited).

Both tables hold business wall-clock times (``timestamp_ntz``).  Comparisons
between them are a single aggregation over the union of both, never a
join, so a signal that is stored many times costs one group, not a pair
per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigwatch.functions import payload, times
from sigwatch.operators import approval, contracts, ordered
from sigwatch.operators.encode import encode_stored_rows
from sigwatch.schemas import (
    ANALYTICAL_COLUMNS,
    ANALYTICAL_TOPIC,
    AUTO_APPROVER,
    KNOWN_KINDS,
    STORED_COLUMNS,
    fields_for,
)
from sigwatch.sources.tables import read_messages, read_table

WAREHOUSE_TABLE = "warehouse_events"
AUDITED_TABLE = "audited_events"


def _warehouse(spark, folder):
    return read_table(spark, folder, WAREHOUSE_TABLE)


def _audited(spark, folder):
    return read_table(spark, folder, AUDITED_TABLE)


def stored_union(warehouse: DataFrame, audited: DataFrame) -> DataFrame:
    w = warehouse.select(F.lit("warehouse").alias("source"), *STORED_COLUMNS,
                         F.lit(None).cast("timestamp_ntz").alias("load_datetime"))
    a = audited.select(F.lit("audited").alias("source"), *STORED_COLUMNS, "load_datetime")
    return w.unionByName(a)


def read_stored_events(spark: SparkSession, folder: str) -> DataFrame:
    """Both stored tables as one, marked by source; nothing merged or dropped."""
    return stored_union(_warehouse(spark, folder), _audited(spark, folder))


def signal_counts(warehouse: DataFrame, audited: DataFrame) -> DataFrame:
    """Per signal (six values, null equal to null): copies in each table."""
    both = (warehouse.select(*ANALYTICAL_COLUMNS, F.lit(1).alias("_w"), F.lit(0).alias("_a"))
            .unionByName(audited.select(*ANALYTICAL_COLUMNS, F.lit(0).alias("_w"), F.lit(1).alias("_a"))))
    return both.groupBy(*ANALYTICAL_COLUMNS).agg(
        F.sum("_w").cast("bigint").alias("warehouse_rows"), F.sum("_a").cast("bigint").alias("audited_rows"))


def reconcile_warehouse_audited(spark: SparkSession, folder: str) -> DataFrame:
    """Signals the warehouse and the audited table hold a different number of times."""
    counts = signal_counts(_warehouse(spark, folder), _audited(spark, folder))
    return counts.where(F.col("warehouse_rows") != F.col("audited_rows"))


def duplicate_groups(warehouse: DataFrame) -> DataFrame:
    return (warehouse.groupBy(*ANALYTICAL_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("id")).alias("ids"))
            .where(F.col("copies") >= 2))


def warehouse_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse rows loaded more than once with identical values."""
    return duplicate_groups(_warehouse(spark, folder))


def surplus_rows(warehouse: DataFrame) -> DataFrame:
    """``id, first_id`` of every row that equals one of a smaller id in all other columns."""
    digest = F.struct(*ANALYTICAL_COLUMNS)
    rows = warehouse.select("id", digest.alias("row"))
    firsts = rows.groupBy("row").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return rows.join(firsts, "row").where(F.col("id") > F.col("first_id")).select("id", "first_id")


def warehouse_surplus_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every warehouse row that repeats an earlier one under a new id, with the row it repeats."""
    return surplus_rows(_warehouse(spark, folder))


WAREHOUSE_SURPLUS_ROWS_SQL = """
SELECT id, first_id FROM (
  SELECT id, min(id) OVER (PARTITION BY type_event, kind_event, id_client, date_create, approved_by, approved_datetime) AS first_id
  FROM warehouse_events)
WHERE id > first_id
"""

ID_RANGE = 1 << 20


def id_gaps(ids: DataFrame) -> DataFrame:
    # ids are unique; a repeated id would only give a zero step, never a gap
    present = ids.select("id").where(F.col("id").isNotNull())
    prev = ordered.previous_and_before(present, [], "id", ordered.number_bucket(F.col("id"), ID_RANGE))
    gaps = prev.where(F.col("id") - F.col("prev") > 1)
    return gaps.select((F.col("prev") + 1).alias("gap_start"), (F.col("id") - 1).alias("gap_end"),
                       (F.col("id") - F.col("prev") - 1).alias("missing"))


def warehouse_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of identity values missing between the smallest and largest id."""
    return id_gaps(_warehouse(spark, folder))


def daily_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per business day: messages on the topic and rows loaded by each store."""
    msgs = read_messages(spark, folder, "analytical_messages")
    text = payload.payload_text(F.col("value"))
    created = times.text_to_instant(payload.lenient_struct(text, fields_for(ANALYTICAL_TOPIC)).getField("dateCreate"))
    m = msgs.select(times.business_date(created).alias("day"), F.lit(1).alias("_m"), F.lit(0).alias("_w"),
                    F.lit(0).alias("_a"))
    w = _warehouse(spark, folder).select(F.to_date("date_create").alias("day"), F.lit(0).alias("_m"),
                                         F.lit(1).alias("_w"), F.lit(0).alias("_a"))
    a = _audited(spark, folder).select(F.to_date("date_create").alias("day"), F.lit(0).alias("_m"),
                                       F.lit(0).alias("_w"), F.lit(1).alias("_a"))
    return m.unionByName(w).unionByName(a).groupBy("day").agg(
        F.sum("_m").cast("bigint").alias("topic_messages"),
        F.sum("_w").cast("bigint").alias("warehouse_rows"),
        F.sum("_a").cast("bigint").alias("audited_rows"))


def audited_load_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Each audited load batch: size, id range and the approvals it carried."""
    out = _audited(spark, folder).groupBy("load_datetime").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.min("approved_datetime").alias("earliest_approved"),
        F.max("approved_datetime").alias("latest_approved"),
    )
    return out.withColumn("max_lag_ms", times.ntz_diff_millis(F.col("load_datetime"), F.col("earliest_approved")))


def load_lag_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per load day: how long approved signals waited for their audited load."""
    rows = _audited(spark, folder).where(F.col("approved_datetime").isNotNull())
    lag = times.ntz_diff_seconds(F.col("load_datetime"), F.col("approved_datetime"))
    return rows.groupBy(F.to_date("load_datetime").alias("load_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(lag).alias("mean_lag_s"),
        F.max(lag).alias("max_lag_s"),
        F.count_if(lag > 3600).alias("over_1h"),
    )


REVIEWER_PATTERN = r"^employee [0-9]{2}\z"


def rule_violations(stored: DataFrame) -> DataFrame:
    auto = approval.is_auto(F.col("type_event"))
    created, approved = F.col("date_create"), F.col("approved_datetime")
    both = created.isNotNull() & approved.isNotNull()
    apart = F.abs(times.ntz_diff_micros(approved, created)) > 1_000_000
    reason = (
        F.when(auto & ~F.coalesce(F.col("approved_by") == F.lit(AUTO_APPROVER), F.lit(False)), F.lit("auto_approver"))
        .when(auto & (~both | apart), F.lit("auto_time"))
        .when(~auto & ~F.coalesce(F.col("approved_by").rlike(REVIEWER_PATTERN), F.lit(False)),
              F.lit("review_approver"))
        .when(both & (approved < created), F.lit("approved_before_created"))
    )
    return stored.select("id", reason.alias("reason")).where(F.col("reason").isNotNull())


def approval_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse rows whose approval contradicts the rules of their type."""
    return rule_violations(_warehouse(spark, folder))


def audited_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Audited rows breaking the declared not-null and length rules."""
    return contracts.audited_violations(_audited(spark, folder))


def signals_per_kind_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approved signals and affected clients per day, type and kind."""
    return _warehouse(spark, folder).groupBy(
        F.to_date("date_create").alias("day"), "type_event", "kind_event").agg(
        F.count(F.lit(1)).alias("signals"), F.count_distinct("id_client").alias("clients"))


def _review_delays(warehouse: DataFrame) -> DataFrame:
    rows = warehouse.where(~approval.is_auto(F.col("type_event"))
                           & F.col("date_create").isNotNull() & F.col("approved_datetime").isNotNull())
    return rows.select("kind_event", times.ntz_diff_seconds(F.col("approved_datetime"), F.col("date_create")).alias("delay"))


def approval_latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Review delay per kind: count, minimum, mean, maximum, delays over an hour."""
    return _review_delays(_warehouse(spark, folder)).groupBy("kind_event").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.min("delay").alias("min_delay_s"),
        F.avg("delay").alias("mean_delay_s"),
        F.max("delay").alias("max_delay_s"),
        F.count_if(F.col("delay") > 3600).alias("over_1h"),
    )


QUANTILE_ACCURACY = 10_000


def approval_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and tail review delay per kind from mergeable quantile sketches."""
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = _review_delays(_warehouse(spark, folder)).groupBy("kind_event").agg(
        F.count(F.lit(1)).alias("reviews"), q.alias("_q"))
    return out.select("kind_event", "reviews", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"),
                      F.col("_q")[2].alias("p99_s"))


SLA_SECONDS = 3600


def sla_breaches(warehouse: DataFrame, sla_seconds: int = SLA_SECONDS) -> DataFrame:
    rows = _reviews(warehouse).where(~approval.is_auto(F.col("type_event"))
                                     & F.col("date_create").isNotNull() & F.col("approved_datetime").isNotNull())
    delay = times.ntz_diff_seconds(F.col("approved_datetime"), F.col("date_create"))
    out = rows.groupBy("approved_by", F.to_date("approved_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(delay > sla_seconds).alias("breaches"),
        F.max(delay).alias("worst_delay_s"),
    )
    return out.withColumn("breach_share", F.col("breaches") / F.col("reviews")).where(F.col("breaches") > 0)


def review_sla_breaches(spark: SparkSession, folder: str, sla_seconds: int = SLA_SECONDS) -> DataFrame:
    """Per employee and day: reviews that took longer than the service level."""
    return sla_breaches(_warehouse(spark, folder), sla_seconds)


def _reviews(warehouse: DataFrame) -> DataFrame:
    return warehouse.where(F.col("approved_by").isNotNull() & (F.col("approved_by") != F.lit(AUTO_APPROVER)))


def employee_review_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews each employee approved per day, and for how many clients."""
    return _reviews(_warehouse(spark, folder)).groupBy(
        "approved_by", F.to_date("approved_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("id_client").alias("clients"))


def employee_kind_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Kinds each employee reviews, as counts and shares of their reviews."""
    counts = _reviews(_warehouse(spark, folder)).groupBy("approved_by", "kind_event").agg(
        F.count(F.lit(1)).alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy("approved_by"))
    return counts.withColumn("share", F.col("reviews") / total)


def kind_mix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Approved signals per month and known kind, one column per kind."""
    rows = _warehouse(spark, folder).where(F.col("date_create").isNotNull())
    kind = F.col("kind_event")
    aggs = [F.count_if(F.coalesce(kind == k, F.lit(False))).alias(k.lower()) for k in KNOWN_KINDS]
    aggs.append(F.count_if(~F.coalesce(kind.isin(KNOWN_KINDS), F.lit(False))).alias("other_kinds"))
    return rows.groupBy(F.trunc(F.to_date("date_create"), "month").alias("month")).agg(*aggs)


def signal_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Signals per type, kind and month with every subtotal and the grand total."""
    # counted first, so that the subtotals expand a row per combination and not per signal
    counts = _warehouse(spark, folder).groupBy(
        "type_event", "kind_event", F.trunc(F.to_date("date_create"), "month").alias("month")).agg(F.count("*").alias("n"))
    return counts.cube("type_event", "kind_event", "month").agg(
        F.grouping("type_event").cast("boolean").alias("type_all"),
        F.grouping("kind_event").cast("boolean").alias("kind_all"),
        F.grouping("month").cast("boolean").alias("month_all"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("signals"),
    )


def encode_analytical_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored warehouse rows re-published as approved-signal messages."""
    return encode_stored_rows(_warehouse(spark, folder))


READ_STORED_EVENTS_SQL = """
SELECT 'warehouse' AS source, id, type_event, kind_event, id_client, date_create, approved_by, approved_datetime,
       CAST(NULL AS TIMESTAMP) AS load_datetime FROM warehouse_events
UNION ALL
SELECT 'audited', id, type_event, kind_event, id_client, date_create, approved_by, approved_datetime, load_datetime
FROM audited_events
"""

RECONCILE_WAREHOUSE_AUDITED_SQL = """
SELECT type_event, kind_event, id_client, date_create, approved_by, approved_datetime,
       sum(w) AS warehouse_rows, sum(a) AS audited_rows
FROM (SELECT *, 1::BIGINT AS w, 0::BIGINT AS a FROM (SELECT type_event, kind_event, id_client, date_create,
             approved_by, approved_datetime FROM warehouse_events)
      UNION ALL
      SELECT *, 0::BIGINT, 1::BIGINT FROM (SELECT type_event, kind_event, id_client, date_create,
             approved_by, approved_datetime FROM audited_events))
GROUP BY ALL HAVING sum(w) <> sum(a)
"""

WAREHOUSE_DUPLICATE_GROUPS_SQL = """
SELECT type_event, kind_event, id_client, date_create, approved_by, approved_datetime,
       count(*) AS copies, list(id ORDER BY id) AS ids
FROM warehouse_events GROUP BY ALL HAVING count(*) >= 2
"""

WAREHOUSE_ID_GAPS_SQL = """
SELECT prev + 1 AS gap_start, id - 1 AS gap_end, id - prev - 1 AS missing
FROM (SELECT id, lag(id) OVER (ORDER BY id) AS prev FROM (SELECT DISTINCT id FROM warehouse_events))
WHERE id - prev > 1
"""

AUDITED_LOAD_BATCHES_SQL = """
SELECT load_datetime, count(*) AS rows, min(id) AS first_id, max(id) AS last_id,
       min(approved_datetime) AS earliest_approved, max(approved_datetime) AS latest_approved,
       date_diff('millisecond', min(approved_datetime), load_datetime) AS max_lag_ms
FROM audited_events GROUP BY load_datetime
"""

LOAD_LAG_BY_DAY_SQL = """
SELECT CAST(load_datetime AS DATE) AS load_day, count(*) AS rows,
       avg((epoch_us(load_datetime) - epoch_us(approved_datetime)) / 1e6) AS mean_lag_s,
       max((epoch_us(load_datetime) - epoch_us(approved_datetime)) / 1e6) AS max_lag_s,
       count(*) FILTER (WHERE (epoch_us(load_datetime) - epoch_us(approved_datetime)) / 1e6 > 3600) AS over_1h
FROM audited_events WHERE approved_datetime IS NOT NULL GROUP BY 1
"""

APPROVAL_RULE_VIOLATIONS_SQL = """
SELECT id, reason FROM (
  SELECT id, CASE
    WHEN type_event IS NOT DISTINCT FROM 'AUTO' AND approved_by IS DISTINCT FROM 'None' THEN 'auto_approver'
    WHEN type_event IS NOT DISTINCT FROM 'AUTO' AND (date_create IS NULL OR approved_datetime IS NULL
         OR abs(epoch_us(approved_datetime) - epoch_us(date_create)) > 1000000) THEN 'auto_time'
    WHEN type_event IS DISTINCT FROM 'AUTO' AND NOT coalesce(regexp_full_match(approved_by, 'employee [0-9]{2}'), false)
         THEN 'review_approver'
    WHEN approved_datetime < date_create THEN 'approved_before_created'
  END AS reason FROM warehouse_events)
WHERE reason IS NOT NULL
"""

AUDITED_CONTRACT_CHECK_SQL = """
SELECT id, reason FROM (
  SELECT id, CASE
    WHEN type_event IS NULL THEN 'type_event_null' WHEN length(type_event) > 20 THEN 'type_event_too_long'
    WHEN kind_event IS NULL THEN 'kind_event_null' WHEN length(kind_event) > 50 THEN 'kind_event_too_long'
    WHEN id_client IS NULL THEN 'id_client_null' WHEN length(id_client) > 10 THEN 'id_client_too_long'
    WHEN date_create IS NULL THEN 'date_create_null'
    WHEN approved_by IS NULL THEN 'approved_by_null' WHEN length(approved_by) > 20 THEN 'approved_by_too_long'
    WHEN approved_datetime IS NULL THEN 'approved_datetime_null'
    WHEN load_datetime IS NULL THEN 'load_datetime_null'
  END AS reason FROM audited_events)
WHERE reason IS NOT NULL
"""

REVIEW_SLA_BREACHES_SQL = """
SELECT approved_by, day, reviews, breaches, worst_delay_s, breaches / reviews AS breach_share FROM (
  SELECT approved_by, CAST(approved_datetime AS DATE) AS day, count(*) AS reviews,
         count(*) FILTER (WHERE (epoch_us(approved_datetime) - epoch_us(date_create)) / 1e6 > 3600) AS breaches,
         max((epoch_us(approved_datetime) - epoch_us(date_create)) / 1e6) AS worst_delay_s
  FROM warehouse_events
  WHERE approved_by IS NOT NULL AND approved_by <> 'None' AND type_event IS DISTINCT FROM 'AUTO'
    AND date_create IS NOT NULL AND approved_datetime IS NOT NULL
  GROUP BY 1, 2)
WHERE breaches > 0
"""

SIGNALS_PER_KIND_DAILY_SQL = """
SELECT CAST(date_create AS DATE) AS day, type_event, kind_event, count(*) AS signals,
       count(DISTINCT id_client) AS clients
FROM warehouse_events GROUP BY 1, 2, 3
"""

APPROVAL_LATENCY_STATS_SQL = """
SELECT kind_event, count(*) AS reviews, min(d) AS min_delay_s, avg(d) AS mean_delay_s, max(d) AS max_delay_s,
       count(*) FILTER (WHERE d > 3600) AS over_1h
FROM (SELECT kind_event, (epoch_us(approved_datetime) - epoch_us(date_create)) / 1e6 AS d FROM warehouse_events
      WHERE type_event IS DISTINCT FROM 'AUTO' AND date_create IS NOT NULL AND approved_datetime IS NOT NULL)
GROUP BY kind_event
"""

EMPLOYEE_REVIEW_WORKLOAD_SQL = """
SELECT approved_by, CAST(approved_datetime AS DATE) AS day, count(*) AS reviews, count(DISTINCT id_client) AS clients
FROM warehouse_events WHERE approved_by IS NOT NULL AND approved_by <> 'None' GROUP BY 1, 2
"""

EMPLOYEE_KIND_MIX_SQL = """
SELECT approved_by, kind_event, count(*) AS reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY approved_by) AS share
FROM warehouse_events WHERE approved_by IS NOT NULL AND approved_by <> 'None' GROUP BY 1, 2
"""

KIND_MIX_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', CAST(date_create AS DATE)) AS DATE) AS month,
  count(*) FILTER (WHERE kind_event = 'LAW_SUITS') AS law_suits,
  count(*) FILTER (WHERE kind_event = 'BANKRUPTCY') AS bankruptcy,
  count(*) FILTER (WHERE kind_event = 'REVENUE_DECREASE') AS revenue_decrease,
  count(*) FILTER (WHERE kind_event = 'SUPPLIER_LOSS') AS supplier_loss,
  count(*) FILTER (WHERE kind_event = 'FINANCIAL_RISKS') AS financial_risks,
  count(*) FILTER (WHERE kind_event = 'TURNOVER_INCREASE') AS turnover_increase,
  count(*) FILTER (WHERE kind_event = 'ACCOUNT_LOCK') AS account_lock,
  count(*) FILTER (WHERE kind_event IS NULL OR kind_event NOT IN ('LAW_SUITS', 'BANKRUPTCY', 'REVENUE_DECREASE',
      'SUPPLIER_LOSS', 'FINANCIAL_RISKS', 'TURNOVER_INCREASE', 'ACCOUNT_LOCK')) AS other_kinds
FROM warehouse_events WHERE date_create IS NOT NULL GROUP BY 1
"""

SIGNAL_CUBE_SQL = """
SELECT type_event, kind_event, month,
       grouping(type_event) = 1 AS type_all, grouping(kind_event) = 1 AS kind_all, grouping(month) = 1 AS month_all,
       count(*) AS signals
FROM (SELECT type_event, kind_event, CAST(date_trunc('month', CAST(date_create AS DATE)) AS DATE) AS month
      FROM warehouse_events)
GROUP BY CUBE (type_event, kind_event, month)
"""
