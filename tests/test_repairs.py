"""Jobs that mend the stored tables: against brute force, reruns, interruptions and changed inputs."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from sigwatch.schemas import ANALYTICAL_COLUMNS, ANALYTICAL_TOPIC, MESSAGE_SCHEMA
from sigwatch.sources.journal import LoadJournal

LIMITS = {"type_event": 20, "kind_event": 50, "id_client": 10, "approved_by": 20}


def _read(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def _dense_after(table, ids):
    top = table.agg(F.max("id")).first()[0]
    return sorted(ids) == list(range(top + 1, top + 1 + len(ids)))


def _broken_rule(row):
    """First null or overlong field of an audited row, in column order."""
    for c in ANALYTICAL_COLUMNS:
        if row[c] is None:
            return f"{c}_null"
        if c in LIMITS and len(row[c]) > LIMITS[c]:
            return f"{c}_too_long"
    return None


def test_rows_of_an_interrupted_run_do_not_count(spark):
    journal = LoadJournal(os.path.join(tempfile.mkdtemp(prefix="sigwatch-journal-"), "j"), "id bigint")
    assert journal.added(spark).count() == 0
    failing = spark.range(1000).repartition(4).withColumn(
        "id", F.when(F.col("id") < 900, F.col("id")).otherwise(F.raise_error(F.lit("interrupted")).cast("bigint")))
    with pytest.raises(Exception, match="interrupted"):
        journal.add(failing)
    spark.range(7).withColumn("run", F.lit("unfinished")).write.mode("append").partitionBy("run").parquet(
        os.path.join(journal.root, "rows"))
    assert journal.added(spark).count() == 0
    assert journal.add(spark.range(3)).count() == 3
    assert journal.add(spark.range(3, 5)).count() == 2
    assert sorted(r["id"] for r in journal.added(spark).collect()) == [0, 1, 2, 3, 4]


FULL = ('{"typeEvent":"AUTO","kindEvent":"LAW_SUITS","idClient":"07","dateCreate":1704067200123,'
        '"approvedBy":"None","approvedDateTime":"1704067200123"}')
# Made-up approved-signal messages that the strict decoder rejects, and whether they can be read in full.
REJECTED = [
    (FULL[:-1] + ',"extra":{"a":[1]}}', True), (FULL.replace('"', "'"), True),
    (FULL.replace('"07"', '{"a":1}'), False), (FULL.replace('"', "'").replace("'07'", "['07']"), False),
    (FULL.replace('"07"', '"{7}"')[:-1] + ',"extra":1}', True), (FULL.replace("typeEvent", "TypeEvent"), False),
    (FULL[:-20], False), (FULL.replace("1704067200123", "1.5", 1), False), ("", False), (None, False),
    (FULL.replace('"07"', '"01234567890"')[:-1] + ',"extra":1}', False), (FULL.replace('"07"', "null")[:-1] + ',"x":1}', False),
]


def _messages(spark, payloads, topic=ANALYTICAL_TOPIC):
    return spark.createDataFrame([(None, None if p is None else bytearray(p.encode()), topic, 0, i, None, 0)
                                  for i, p in enumerate(payloads)], MESSAGE_SCHEMA)
