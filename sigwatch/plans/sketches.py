"""Approximate and sampled answers with bounded memory.

* distinct clients per day: HyperLogLog++ (``approx_count_distinct``),
  merged across partitions in the partial aggregate;
* heavy hitters: one ``approx_top_k`` sketch with a fixed number of counters;
* stratified sample: a seeded hash of each row's place, which keeps the same rate
  in every kind without any grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigwatch.functions import times
from sigwatch.sources.tables import read_signals

DISTINCT_RSD = 0.01


def approx_distinct_clients_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct clients and exact signals per Moscow day."""
    rows = read_signals(spark, folder).where(F.col("date_create").isNotNull())
    return rows.groupBy(times.business_date(F.col("date_create")).alias("day")).agg(
        F.approx_count_distinct("id_client", DISTINCT_RSD).alias("clients_est"),
        F.count(F.lit(1)).alias("signals"))


#: At most 200 clients can hold 0.5% or more of all signals.
MOST_HITTERS = 200
TRACKED = 20_000
HEAVY_SHARE = 0.01
LIGHT_SHARE = 0.005


def heavy_hitters(signals: DataFrame, tracked: int = TRACKED) -> DataFrame:
    """Clients above three quarters of ``HEAVY_SHARE``, from one sketch of ``tracked`` counters."""
    top = F.expr(f"approx_top_k(id_client, {MOST_HITTERS}, {tracked}) FILTER (WHERE id_client IS NOT NULL)")
    found = signals.agg(F.count(F.lit(1)).alias("n"), top.alias("top")).select("n", F.explode("top").alias("hit"))
    # every client at 1% or more is well above the middle of both shares, any below 0.5% well below it
    return found.where(F.col("hit.count") >= F.col("n") * (HEAVY_SHARE + LIGHT_SHARE) / 2).select(
        F.col("hit.item").alias("id_client"), F.col("hit.count").cast("bigint").alias("signals_est"))


def heavy_hitter_clients_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Clients taking 1% or more of all signals, found in one pass with small memory."""
    return heavy_hitters(read_signals(spark, folder))


def stratified_signal_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each raw signal kept independently with probability ``fraction``.

    The choice is a hash of the seed and the row's place in its file, so it
    does not depend on how the files are split or on the cluster.
    """
    signals = read_signals(spark, folder)
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return signals.where(F.pmod(place, F.lit(1_000_000_007)) < int(fraction * 1_000_000_007)).select(signals.columns)
