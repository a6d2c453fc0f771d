"""Learned and forecast views of the signals, trained with Spark MLlib.

Features are built from pre-aggregated counts (per client and month, per
kind and day), so training data stays small relative to the raw signals
and a hot client contributes one row per month, not one row per signal.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigwatch.functions import times
from sigwatch.operators import approval
from sigwatch.schemas import KNOWN_KINDS
from sigwatch.session import stored_model, written
from sigwatch.sources.tables import read_signals, read_table

SEED = 7


def _month_index(ts) -> Column:
    d = times.business_date(ts)
    return F.year(d) * 12 + F.month(d) - 1


KIND_COUNTS = [k.lower() for k in KNOWN_KINDS] + ["other"]


def kind_counts() -> list[Column]:
    """Signals of each known kind, and of all others together."""
    kind = F.col("kind_event")
    return [*[F.count_if(F.coalesce(kind == k, F.lit(False))).alias(k.lower()) for k in KNOWN_KINDS],
            F.count_if(~F.coalesce(kind.isin(KNOWN_KINDS), F.lit(False))).alias("other")]


def monthly_counts(signals: DataFrame) -> DataFrame:
    """Per client and business month with signals: how many were reviewed, and how many of each kind."""
    rows = signals.where(F.col("id_client").isNotNull() & F.col("date_create").isNotNull())
    return rows.groupBy("id_client", _month_index(F.col("date_create")).alias("m")).agg(
        F.count_if(~approval.is_auto(F.col("type_event"))).alias("reviewed"), *kind_counts())


QUIET_CAP = 3
RISK_FEATURES = ["quiet_months", "reviewed_so_far", *[f"{k}_so_far" for k in KIND_COUNTS]]


def client_histories(monthly: DataFrame, last: int) -> DataFrame:
    """Per client and month with signals: counts of the whole history so far, and what came next.

    ``gap`` is the number of months until the next one with signals, or until
    ``last``; ``next_bankruptcy`` says whether that month brought a bankruptcy.
    """
    months = Window.partitionBy("id_client").orderBy("m")  # a row per month, however many signals it had
    return monthly.select(
        "id_client", "m", *[F.sum(c).over(months).alias(f"{c}_so_far") for c in ["reviewed", *KIND_COUNTS]],
        (F.coalesce(F.lead("m").over(months), F.lit(last)) - F.col("m")).alias("gap"),
        F.coalesce((F.lead("bankruptcy").over(months) > 0).cast("double"), F.lit(0.0)).alias("next_bankruptcy"),
        F.lead("m").over(months).isNull().alias("latest"))


def observed_months(histories: DataFrame) -> DataFrame:
    """Every month from a client's first signal on, quiet ones included, with next month's bankruptcy as ``label``.

    Quiet months after the third look alike to the model, so they form one
    row with their number as ``weight``.
    """
    calm = F.col("gap") - 1  # months that were followed by one without signals
    states = [F.struct(F.lit(q).alias("quiet_months"),
                       (F.greatest(calm - q, F.lit(0)) if q == QUIET_CAP else (calm > q).cast("int")).cast("double").alias("weight"),
                       F.lit(0.0).alias("label")) for q in range(QUIET_CAP + 1)]
    states.append(F.struct(F.least(calm, F.lit(QUIET_CAP)).alias("quiet_months"), F.lit(1.0).alias("weight"),
                           F.col("next_bankruptcy").alias("label")))
    return (histories.where("gap > 0").select("*", F.explode(F.array(*states)).alias("state"))
            .select(*RISK_FEATURES[1:], "state.*").where("weight > 0"))


def bankruptcy_risk(signals: DataFrame) -> DataFrame:
    # the monthly counts feed several training passes; a written table cuts their lineage
    monthly = written(monthly_counts(signals), "model-input")
    last = monthly.agg(F.max("m")).first()[0]
    histories = client_histories(monthly, last)
    assembler = VectorAssembler(inputCols=RISK_FEATURES, outputCol="features")
    model = LogisticRegression(maxIter=50, regParam=0.01, labelCol="label", weightCol="weight").fit(
        assembler.transform(written(observed_months(histories), "model-input")))
    now = histories.where("latest").withColumn("quiet_months", F.least(F.lit(last) - F.col("m"), F.lit(QUIET_CAP)))
    as_of = F.make_date(F.lit(last // 12), F.lit(last % 12 + 1), F.lit(1))
    return stored_model(histories.sparkSession, model).transform(assembler.transform(now)).select(
        "id_client", as_of.alias("as_of_month"), *RISK_FEATURES, vector_to_array("probability")[1].alias("risk"))


def client_bankruptcy_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Per client, the learned probability of a bankruptcy signal in the next month."""
    return bankruptcy_risk(read_signals(spark, folder))


def review_delays(warehouse: DataFrame) -> DataFrame:
    """Reviewed signals with what the forecast looks at; kinds that are missing or unknown share number 0."""
    rows = warehouse.where(~approval.is_auto(F.col("type_event"))
                           & F.col("date_create").isNotNull() & F.col("approved_datetime").isNotNull())
    return rows.select(
        "id", "kind_event",
        F.coalesce(F.array_position(F.array(*map(F.lit, KNOWN_KINDS)), F.col("kind_event")), F.lit(0)).alias("kind_no"),
        (F.weekday("date_create") + 1).alias("weekday"),
        F.hour("date_create").alias("hour"),
        times.ntz_diff_seconds(F.col("approved_datetime"), F.col("date_create")).alias("delay_s"),
        (F.pmod(F.xxhash64("id"), F.lit(5)) == 0).alias("held_out"),
    )


def delay_model(train: DataFrame):
    """Fits on one weighted row per kind, weekday and hour, however many signals there are."""
    means = train.groupBy("kind_no", "weekday", "hour").agg(
        F.avg("delay_s").alias("delay_s"), F.count("*").cast("double").alias("weight"))
    stages = [
        OneHotEncoder(inputCols=["kind_no", "weekday", "hour"], outputCols=["kind_oh", "wd_oh", "hour_oh"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["kind_oh", "wd_oh", "hour_oh"], outputCol="features"),
        LinearRegression(labelCol="delay_s", weightCol="weight", regParam=0.1, elasticNetParam=0.0),
    ]
    return stored_model(means.sparkSession, Pipeline(stages=stages).fit(written(means, "model-input")))


def delay_forecast(warehouse: DataFrame) -> DataFrame:
    rows = review_delays(warehouse)
    out = delay_model(rows.where(~F.col("held_out"))).transform(rows)
    return out.select("id", "kind_event", F.col("weekday").cast("int"), F.col("hour").cast("int"), "delay_s",
                      F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_delay_s"), "held_out")


def review_delay_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted review delay of each reviewed signal from its kind, weekday and hour."""
    return delay_forecast(read_table(spark, folder, "warehouse_events"))


CLUSTERS = 4
SHARE_COLUMNS = [f"{k}_share" for k in KIND_COUNTS]


def kind_mix(signals: DataFrame) -> DataFrame:
    per_client = signals.where(F.col("id_client").isNotNull()).groupBy("id_client").agg(
        F.count(F.lit(1)).alias("signals"), *kind_counts())
    return per_client.select("id_client", "signals",
                             *[(F.col(k) / F.col("signals")).alias(f"{k}_share") for k in KIND_COUNTS])


def kind_clusters(signals: DataFrame, k: int = CLUSTERS) -> DataFrame:
    mix = written(kind_mix(signals), "model-input")
    data = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features").transform(mix)
    model = KMeans(k=k, seed=SEED, maxIter=30, featuresCol="features", predictionCol="cluster").fit(data)
    return stored_model(data.sparkSession, model).transform(data).select("id_client", F.col("cluster").cast("int"), "signals", *SHARE_COLUMNS)


def client_kind_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clients grouped by the mix of signal kinds they receive (k-means)."""
    return kind_clusters(read_signals(spark, folder))


HORIZON_DAYS = 7
WEEK_WEIGHT = 0.8


def volume_forecast(signals: DataFrame, horizon: int = HORIZON_DAYS, week_weight: float = WEEK_WEIGHT) -> DataFrame:
    """Per kind and coming day, the mean count of that weekday over all weeks so far.

    Each week weighs ``week_weight`` times the week after it.  Days without
    signals count as zero.
    """
    rows = signals.where(F.col("kind_event").isNotNull() & F.col("date_create").isNotNull())
    daily = rows.groupBy("kind_event", times.business_date(F.col("date_create")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    first_day, last_day = daily.agg(F.min("day")).scalar(), daily.agg(F.max("day")).scalar()
    age = F.date_diff(last_day, F.col("day"))
    faded = F.sum(F.col("n") * F.pow(F.lit(week_weight), F.floor(age / 7))).alias("faded")
    per_weekday = daily.groupBy("kind_event", (age % 7).alias("before")).agg(faded)
    # the weights of all weeks since the first day add up to a geometric series
    weeks = F.floor((F.date_diff(last_day, first_day) - F.col("before")) / 7) + 1
    weights = (1 - F.pow(F.lit(week_weight), weeks)) / (1 - week_weight)
    future = daily.select("kind_event").distinct().select(
        "kind_event", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")).withColumn(
        "before", F.pmod(-F.col("ahead"), F.lit(7)))
    return future.join(per_weekday, ["kind_event", "before"], "left").select(
        "kind_event", F.date_add(last_day, F.col("ahead")).alias("day"),
        F.coalesce(F.col("faded") / weights, F.lit(0.0)).alias("forecast"))


def daily_signal_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next days' signals per kind: weighted same-weekday average over all weeks so far."""
    return volume_forecast(read_signals(spark, folder))
