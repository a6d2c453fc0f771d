"""Intermediate tables: what they leave on disk."""

import time

from sigwatch.llm.staging import staged


def test_staged_tables_leave_no_shuffle_files(spark):
    def shuffle_files():
        found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (found.apply(i).getName() for i in range(found.size())) if name.startswith("shuffle_")}

    before = shuffle_files()
    table = staged(spark.range(1_000).repartition(3, "id"), "numbers")
    end = time.monotonic() + 10
    while shuffle_files() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffle_files() - before and table.count() == 1_000
