"""What an upsert of monthly batches rewrites."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from taxilake.loads import merge


def test_only_stored_days_are_rewritten_by_a_fixed_key(spark, monkeypatch):
    rewritten = []

    def watched(table, session, affected, *args, **options):
        rewritten.append(affected)
        return rewrite(table, session, affected, *args, **options)

    rewrite = merge.rewrite_partitions
    monkeypatch.setattr(merge, "rewrite_partitions", watched)
    rows = [(1, "a", "2024-01-30 08:00:00"), (2, "a", "2024-01-31 08:00:00"), (3, "a", None)]
    more = [(2, "b", "2024-01-31 08:00:00"), (4, "b", "2024-01-31 09:00:00"), (5, "b", "2024-02-01 08:00:00"), (3, "b", None)]
    batches = [spark.createDataFrame(b, "id long, v string, at string").withColumn("at", F.col("at").cast("timestamp_ntz")) for b in (rows, more)]
    target = merge.work_table(spark, "upsert_volume", batches[0].schema)
    for batch in (*batches, batches[1]):
        merge.merge_upsert(batch, target, "id", "at", key_fixes_partition=True)
    assert sorted((r.id, r.v) for r in target.read(spark).collect()) == [(1, "a"), (2, "b"), (3, "b"), (4, "b"), (5, "b")]
    assert rewritten == [[dt.date(2024, 1, 31), None], [dt.date(2024, 1, 31), dt.date(2024, 2, 1), None]]
