"""What stored tables leave on disk."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from taxilake.llm.storage import stored, stored_meanwhile


def _shuffle_files(spark) -> set[str]:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {x for top in folders for _, _, names in os.walk(top) for x in names if x.startswith("shuffle_")}


def test_storing_a_table_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    kept = stored(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count(), "counts")
    for _ in range(50):  # they go in the background
        if not (left := _shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left
    assert [r["count"] for r in kept.collect()] == [100] * 100


def test_a_table_stored_meanwhile_goes_after_its_use(spark):
    with stored_meanwhile(spark.range(10), "numbers") as rows:
        assert rows.count() == 10
        files = [f.removeprefix("file://") for f in rows.inputFiles()]
        assert all(os.path.exists(f) for f in files)
    assert not any(os.path.exists(f) for f in files)
