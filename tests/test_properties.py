"""Laws of the jobs without an exact SQL statement: brute force, bounds, plans."""

import datetime
import json
import math
import os
import random
import re
import unicodedata
import zoneinfo
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sigwatch.operators import approval, decode
from sigwatch.plans import clients, messages, models, sketches, stores
from sigwatch.schemas import ANALYTICAL_TOPIC, MESSAGE_SCHEMA, MONITORING_TOPIC

from .sqlcheck import spark_rows


def _arrow_rows(folder, table, columns):
    return pq.read_table(os.path.join(folder, f"{table}.parquet"), columns=columns).to_pylist()


@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_client_id_variants_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    counts = Counter(r["id_client"] for r in _arrow_rows(folder, "problem_signals", ["id_client"])
                     if r["id_client"] is not None)
    groups = {}
    for raw, n in counts.items():
        groups.setdefault(unicodedata.normalize("NFKC", raw).strip(), []).append((raw, n))
    expected = {k: (tuple(sorted(r for r, _ in v)), sum(n for _, n in v)) for k, v in groups.items() if len(v) >= 2}
    got = {r["normal_id"]: (tuple(r["variants"]), r["rows"]) for r in clients.client_id_variants(spark, folder).collect()}
    assert got == expected


def _utf8_start(b):
    try:
        b.decode("utf-8")
        return None
    except UnicodeDecodeError as err:
        return err.start


@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_invalid_utf8_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = set()
    for table in ("monitoring_messages", "analytical_messages"):
        for r in _arrow_rows(folder, table, ["topic", "partition", "offset", "value"]):
            if r["value"] is not None and _utf8_start(r["value"]) is not None:
                expected.add((r["topic"], r["partition"], r["offset"], len(r["value"]), _utf8_start(r["value"])))
    got = set(tuple(r) for r in messages.invalid_utf8_payloads(spark, folder).collect())
    assert got == expected and expected


def _leading_object(text):
    try:
        obj, _ = json.JSONDecoder().raw_decode(text.lstrip(" \t\n\r"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_payload_key_inventory_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = Counter()
    for table in ("monitoring_messages", "analytical_messages"):
        for r in _arrow_rows(folder, table, ["topic", "value"]):
            if r["value"] is None:
                continue
            text = r["value"].decode("utf-8", errors="replace")
            obj = _leading_object(text)
            if obj is None:
                continue
            for k in obj:
                expected[(r["topic"], k)] += 1
    got = {(r["topic"], r["key_name"]): r["messages"] for r in messages.payload_key_inventory(spark, folder).collect()}
    assert got == dict(expected)


def test_assign_row_ids_dense_and_repeatable(spark, sf_medium):
    first = messages.assign_row_ids(spark, sf_medium)
    top = spark.read.parquet(f"{sf_medium}/warehouse_events.parquet").agg(F.max("id")).first()[0]
    n = first.count()
    assert tuple(first.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first()) == (top + 1, top + n, n)
    again = messages.assign_row_ids(spark, sf_medium)
    assert sorted(spark_rows(first)) == sorted(spark_rows(again))


def test_approver_is_spread_evenly(spark):
    rows = spark.range(200_000).select(
        F.lit("VERIFICATED").alias("type_event"), F.lit("ACCOUNT_LOCK").alias("kind_event"),
        F.lpad((F.col("id") % 100).cast("string"), 2, "0").alias("id_client"),
        F.timestamp_millis(F.lit(1704067200000) + F.col("id") * 997).alias("date_create"))
    shares = approval.assign_approver(rows).groupBy("approved_by").count().collect()
    assert len(shares) == 100
    assert all(0.007 <= r["count"] / 200_000 <= 0.013 for r in shares)
    assert all(len(r["approved_by"]) == 11 for r in shares)


def test_warehouse_limits_count_characters(spark):
    ok, long = "а" * 20, "а" * 21
    payloads = [json.dumps({"typeEvent": "VERIFICATED", "approvedBy": ok}, ensure_ascii=False),
                json.dumps({"typeEvent": "VERIFICATED", "approvedBy": long}, ensure_ascii=False),
                json.dumps({"idClient": "12345678901"}), "not json"]
    msgs = spark.createDataFrame([(None, bytearray(p.encode()), ANALYTICAL_TOPIC, 0, i, None, 0)
                                  for i, p in enumerate(payloads)], MESSAGE_SCHEMA)
    got = {r["offset"]: (r["accepted"], r["reason"]) for r in messages.warehouse_check(msgs).collect()}
    assert got == {0: (True, None), 1: (False, "approved_by_too_long"), 2: (False, "id_client_too_long"),
                   3: (True, None)}


def test_heavy_hitters_bounds(spark, sf_medium):
    rows = _arrow_rows(sf_medium, "problem_signals", ["id_client"])
    n = len(rows)
    exact = Counter(r["id_client"] for r in rows if r["id_client"] is not None)
    got = {r["id_client"]: r["signals_est"] for r in sketches.heavy_hitter_clients_approx(spark, sf_medium).collect()}
    assert all(exact[c] >= 0.005 * n for c in got)
    assert all(c in got for c, k in exact.items() if k >= 0.01 * n)
    assert all(abs(got[c] - exact[c]) <= 0.001 * n for c in got)


def test_heavy_hitters_among_more_clients_than_the_sketch_tracks(spark):
    rows = spark.range(200_000).selectExpr("CASE WHEN id % 50 = 0 THEN 'hot' WHEN id % 7 = 0 THEN NULL ELSE concat('c', id) END AS id_client")
    got = {r.id_client: r.signals_est for r in sketches.heavy_hitters(rows, tracked=2_000).collect()}
    assert got.keys() == {"hot"} and abs(got["hot"] - 4_000) <= 200


def test_sample_and_ids_do_not_depend_on_the_cluster(spark, sf_medium):
    def results(partitions, split):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            return [set(map(tuple, job(spark, sf_medium).collect()))
                    for job in (sketches.stratified_signal_sample, messages.assign_row_ids)]
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.files.maxPartitionBytes")

    assert results("3", "20k") == results("50", "128m")


def test_rejected_messages_are_stored_or_stop_the_job(spark, sf_small):
    bad = messages.quarantine_monitoring_messages(spark, sf_small)
    assert bad.count() > 0 and bad.inputFiles()
    with pytest.raises(Exception, match="rejected message"):
        messages.decode_monitoring_strict(spark, sf_small, fail_on_bad=True).collect()


def test_approx_distinct_within_five_percent(spark, sf_medium):
    rows = _arrow_rows(sf_medium, "problem_signals", ["id_client", "date_create"])
    exact = {}
    msk = zoneinfo.ZoneInfo("Europe/Moscow")
    for r in rows:
        if r["date_create"] is not None:
            exact.setdefault(r["date_create"].astimezone(msk).date(), set()).add(r["id_client"])
    got = {r["day"]: r["clients_est"] for r in sketches.approx_distinct_clients_per_day(spark, sf_medium).collect()}
    assert set(got) == set(exact)
    for day, ids in exact.items():
        true = len(ids - {None})
        assert abs(got[day] - true) <= 0.05 * true


def test_latency_quantiles_rank_within_one_percent(spark, sf_medium):
    delays = stores._review_delays(spark.read.parquet(f"{sf_medium}/warehouse_events.parquet"))
    per_kind = {}
    for r in delays.collect():
        per_kind.setdefault(r["kind_event"], []).append(r["delay"])
    for r in stores.approval_latency_quantiles(spark, sf_medium).collect():
        values = sorted(per_kind[r["kind_event"]])
        assert r["reviews"] == len(values)
        for q, est in ((0.5, r["p50_s"]), (0.9, r["p90_s"]), (0.99, r["p99_s"])):
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_stratified_sample_rate_and_reproducibility(spark, sf_medium):
    sample = sketches.stratified_signal_sample(spark, sf_medium, fraction=0.1, seed=5)
    again = sketches.stratified_signal_sample(spark, sf_medium, fraction=0.1, seed=5)
    assert Counter(spark_rows(sample)) == Counter(spark_rows(again))
    totals = Counter(r["kind_event"] for r in _arrow_rows(sf_medium, "problem_signals", ["kind_event"]))
    kept = Counter(r["kind_event"] for r in sample.collect())
    for kind, m in totals.items():
        assert abs(kept[kind] - m * 0.1) <= 4 * math.sqrt(m * 0.1 * 0.9) + 1


def test_daily_load_reconciliation_totals(spark, sf_medium):
    out = stores.daily_load_reconciliation(spark, sf_medium)
    sums = out.agg(F.sum("topic_messages"), F.sum("warehouse_rows"), F.sum("audited_rows")).first()
    n = [spark.read.parquet(f"{sf_medium}/{t}.parquet").count()
         for t in ("analytical_messages", "warehouse_events", "audited_events")]
    assert list(sums) == n
    assert out.select("day").distinct().count() == out.count()


@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_review_backlog_is_sent_less_approved(spark, request, which):
    folder = request.getfixturevalue(which)
    columns = ["type_event", "kind_event", "id_client", "date_create"]
    sent = Counter(map(tuple, messages.decode_monitoring_strict(spark, folder).select(columns).collect()))
    back = Counter(map(tuple, messages.decode_analytical_strict(spark, folder).select(columns).collect()))
    found = {tuple(r[c] for c in columns): r["pending"] for r in messages.review_backlog(spark, folder).collect()}
    assert found == dict(sent - back)


@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_late_signals_by_hand(spark, request, which):
    folder = request.getfixturevalue(which)
    day = 86_400_000
    broker = spark.read.parquet(os.path.join(folder, "analytical_messages.parquet")).select(
        "partition", "offset", F.unix_millis("timestamp").alias("at"))
    decoded = messages.decode_analytical_lenient(spark, folder).select(
        "partition", "offset", F.unix_millis("date_create").alias("created"))
    created = Counter(map(tuple, decoded.collect()))
    times_of = {(r["partition"], r["offset"]): r["at"] for r in broker.collect()}
    expected = Counter()
    for (partition, offset, made), n in created.items():
        if made is not None and times_of[partition, offset] - made > day:
            expected[partition, offset, times_of[partition, offset] - made] += n
    found = Counter((r["partition"], r["offset"], r["lag_ms"]) for r in messages.late_signals(spark, folder).collect())
    assert expected and found == expected


def test_numbers_and_objects_keep_their_text(spark):
    """Payloads made up for the test."""
    values = ['{"typeEvent": 7.10, "kindEvent":1e2,"idClient":100.00}', '{"idClient": 1.0, "x": {"idClient": 9.90}, "kindEvent": "b 2.0"}',
              '{"typeEvent": {"a": 1, "b": "}"}, "kindEvent": [1, 2.50], "idClient": -0}']
    rows = spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(values)], "partition int, offset bigint, value binary")
    lenient = decode.decode_lenient(rows, MONITORING_TOPIC).orderBy("offset").collect()
    assert [tuple(r)[2:5] for r in lenient] == [
        ("7.10", "1e2", "100.00"), (None, "b 2.0", "1.0"), ('{"a": 1, "b": "}"}', "[1, 2.50]", "-0")]
    strict = decode.decode_strict(rows, MONITORING_TOPIC).collect()
    assert [tuple(r)[2:5] for r in strict] == [("7.10", "1e2", "100.00")]


def test_models_shapes(spark, sf_medium):
    risk = models.client_bankruptcy_risk(spark, sf_medium)
    assert risk.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    assert risk.select("id_client").distinct().count() == risk.count()
    assert risk.select("as_of_month").distinct().count() == 1
    clusters = models.client_kind_clusters(spark, sf_medium)
    assert clusters.select("cluster").distinct().count() <= models.CLUSTERS
    forecast = models.daily_signal_volume_forecast(spark, sf_medium)
    assert forecast.where(F.col("forecast") < 0).count() == 0
    assert forecast.groupBy("kind_event").count().where(f"count != {models.HORIZON_DAYS}").count() == 0


def test_volume_forecast_weighs_all_weeks(spark):
    start = datetime.datetime(2024, 1, 1, 9, tzinfo=datetime.UTC)
    counts = {0: 3, 2: 1, 7: 5, 14: 8, 16: 2, 70: 4, 75: 1}  # signals by days since the start
    rows = [("bank", "BANKRUPTCY", "c", start + datetime.timedelta(days=d)) for d, n in counts.items() for _ in range(n)]
    signals = spark.createDataFrame(rows, "type_event string, kind_event string, id_client string, date_create timestamp")
    found = {(r["day"] - start.date()).days: r["forecast"] for r in models.volume_forecast(signals, week_weight=0.5).collect()}
    for day in range(76, 83):
        past = [(0.5 ** ((75 - d) // 7), counts.get(d, 0)) for d in range(76) if (day - d) % 7 == 0]
        assert found[day] == pytest.approx(sum(w * n for w, n in past) / sum(w for w, _ in past))


def test_risk_follows_a_clients_history(spark):
    """Made-up clients: every third has a lawsuit, and a bankruptcy a month later."""
    def at(month):
        return datetime.datetime(2024, month, 15, tzinfo=datetime.UTC)
    rows = [("t", "LAW_SUITS" if c % 3 == 0 else "SUPPLIER_LOSS", str(c), at(1 + c % 5)) for c in range(90)]
    rows += [("t", "BANKRUPTCY", str(c), at(2 + c % 5)) for c in range(0, 90, 3)]
    rows += [("t", "LAW_SUITS", "new", at(6)), ("t", "SUPPLIER_LOSS", "calm", at(6))]
    signals = spark.createDataFrame(rows, "type_event string, kind_event string, id_client string, date_create timestamp")
    found = {r["id_client"]: r for r in models.bankruptcy_risk(signals).collect()}
    assert len(found) == 92
    assert found["new"]["risk"] > 2 * found["calm"]["risk"]
    assert found["1"]["quiet_months"] == 3 and found["0"]["law_suits_so_far"] == 1
    monthly = models.monthly_counts(signals)
    last = 2024 * 12 + 5
    months = models.observed_months(models.client_histories(monthly, last))
    # every month from each client's first signal to the one before the last
    assert months.agg(F.sum("weight")).first()[0] == sum(5 - c % 5 for c in range(90))
    assert months.where("label = 1").count() == 30


def test_delay_model_beats_the_constant_on_held_out_rows(spark, sf_medium):
    out = models.review_delay_forecast(spark, sf_medium)
    train_mean = out.where(~F.col("held_out")).agg(F.avg("delay_s")).first()[0]
    held = out.where("held_out")
    err = held.agg(F.avg((F.col("predicted_delay_s") - F.col("delay_s")) ** 2),
                   F.avg((F.lit(train_mean) - F.col("delay_s")) ** 2)).first()
    assert err[0] <= err[1] * 1.05


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_and_decoders_stay_on_the_jvm(spark, sf_medium):
    signals = spark.read.parquet(f"{sf_medium}/problem_signals.parquet")
    msgs = spark.read.parquet(f"{sf_medium}/analytical_messages.parquet")
    for df in (approval.signal_ledger(signals), decode.decode_strict(msgs, ANALYTICAL_TOPIC),
               decode.decode_lenient(msgs, ANALYTICAL_TOPIC)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "Exchange" not in plan


_KNOWN = {
    "monitoringserv": ["typeEvent", "kindEvent", "idClient", "dateCreate"],
    "analyticalserv": ["typeEvent", "kindEvent", "idClient", "dateCreate", "approvedBy", "approvedDateTime"],
}
_TIME_KEYS = {"dateCreate", "approvedDateTime"}
_ISO = re.compile(r"\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2})?(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?)?")


def _reject_constant(name):
    raise ValueError(name)


def _strict_reason(value, topic):
    if value is None:
        return "null_message"
    text = value.decode("utf-8", errors="replace")
    trimmed = text.strip(" \t\n\r")
    if trimmed == "null":
        return "null_message"
    try:
        obj, _ = json.JSONDecoder(parse_constant=_reject_constant).raw_decode(trimmed)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    if any(k not in _KNOWN[topic] for k in obj):
        return "unknown_field"
    if any(isinstance(obj.get(k), (dict, list)) for k in _KNOWN[topic]):
        return "wrong_type"
    for k in _TIME_KEYS & set(_KNOWN[topic]):
        v = obj.get(k)
        if v is None:
            continue
        if isinstance(v, int) and not isinstance(v, bool):
            continue
        if isinstance(v, str) and (re.fullmatch(r"[0-9]+", v) or _ISO.fullmatch(v)):
            continue
        return "bad_time"
    return None


@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
@pytest.mark.parametrize("table,topic", [("monitoring_messages", "monitoringserv"),
                                         ("analytical_messages", "analyticalserv")])
def test_strict_reasons_brute_force(spark, request, which, table, topic):
    folder = request.getfixturevalue(which)
    expected = {(r["partition"], r["offset"]): _strict_reason(r["value"], topic)
                for r in _arrow_rows(folder, table, ["partition", "offset", "value"])}
    msgs = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    got = {(r["partition"], r["offset"]): r["reason"] for r in decode.strict_verdict(msgs, topic).collect()}
    assert got == expected


def _lenient_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_lenient_text_fields_brute_force_on_standard_json(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = {}
    for r in _arrow_rows(folder, "analytical_messages", ["partition", "offset", "value"]):
        if r["value"] is None:
            continue
        try:
            obj, _ = json.JSONDecoder().raw_decode(r["value"].decode("utf-8", errors="replace").lstrip(" \t\n\r"))
        except ValueError:
            continue
        if isinstance(obj, dict):
            expected[(r["partition"], r["offset"])] = tuple(
                _lenient_text(obj.get(k)) for k in ("typeEvent", "kindEvent", "idClient", "approvedBy"))
    msgs = spark.read.parquet(os.path.join(folder, "analytical_messages.parquet"))
    decoded = decode.decode_lenient(msgs, ANALYTICAL_TOPIC)
    got = {(r["partition"], r["offset"]): (r["type_event"], r["kind_event"], r["id_client"], r["approved_by"])
           for r in decoded.collect()}
    assert {k: got[k] for k in expected} == expected


def _scan_schemas(df):
    return re.findall(r"ReadSchema: struct<([^>]*)>", _plan(df))


def test_scans_read_only_the_columns_they_need(spark, sf_medium):
    daily = stores.signals_per_kind_daily(spark, sf_medium)
    assert all("approved_by" not in s and "id:" not in s for s in _scan_schemas(daily))
    hot = clients.hot_clients(spark, sf_medium)
    plan = _plan(hot)
    assert "IsNotNull(id_client)" in plan
    assert all(s in ("id_client:string", "") for s in _scan_schemas(hot))
    gaps = stores.warehouse_id_gaps(spark, sf_medium)
    assert all(s == "id:bigint" for s in _scan_schemas(gaps))


def test_pending_review_age_adds_up_to_the_backlog(spark, sf_medium):
    backlog = messages.review_backlog(spark, sf_medium)
    ages = messages.pending_review_age(spark, sf_medium)
    assert ages.agg(F.sum("signals")).first()[0] == backlog.agg(F.sum("pending")).first()[0]
    per_kind = {r["kind_event"]: r["n"] for r in backlog.groupBy("kind_event").agg(F.sum("pending").alias("n")).collect()}
    by_kind = {r["kind_event"]: r["n"] for r in ages.groupBy("kind_event").agg(F.sum("signals").alias("n")).collect()}
    assert per_kind == by_kind
    assert set(r["age_band"] for r in ages.collect()) <= {"under_1h", "1h_to_1d", "1d_to_7d", "over_7d", "unknown"}
