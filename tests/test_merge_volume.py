"""What an insert-only merge of monthly batches compares with the table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from taxilake.loads import merge, warehouse
from taxilake.loads.partitions import PartitionedTable
from taxilake.workspace import METHOD_LIMIT


def test_only_rows_of_stored_days_are_compared(spark, monkeypatch):
    compared = []

    def watched(table, session, values):
        compared.append(set(values))
        return read(table, session, values)

    read = PartitionedTable.read_partitions
    monkeypatch.setattr(PartitionedTable, "read_partitions", watched)
    rows = [("1", "a", "2024-01-30 08:00:00"), ("2", "a", "2024-01-31 08:00:00"), ("3", "a", None)]
    more = [("2", "b", "2024-01-31 08:00:00"), ("4", "b", "2024-01-31 09:00:00"), ("5", "b", "2024-02-01 08:00:00"),
            ("5", "b", "2024-02-01 08:00:00"), ("3", "b", None), ("6", "b", None)]
    batches = [spark.createDataFrame(b, "unique_row_id string, filename string, at string").withColumn("at", F.col("at").cast("timestamp_ntz"))
               for b in (rows, more)]
    load = merge.TripLoad(batches[0].schema, ["at"], "at")
    target = merge.work_table(spark, "merge_volume", load.schema)
    target.create_if_absent(spark)
    for batch in (*batches, batches[1]):
        merge.merge_insert_new(batch, target, load)
    found = sorted((r.unique_row_id, r.filename) for r in target.read(spark).collect())
    assert found == [("1", "a"), ("2", "a"), ("3", "a"), ("4", "b"), ("5", "b"), ("5", "b"), ("6", "b")]
    january, february = dt.date(2024, 1, 31), dt.date(2024, 2, 1)
    assert compared == [set(), {january, None}, {january, february, None}]


def test_a_month_is_stored_by_code_that_the_jvm_compiles(spark, monkeypatch, tmp_path):
    limits = []

    def watched(rows, path):
        limits.append(int(spark.conf.get(METHOD_LIMIT)))
        return store(rows, path)

    store = warehouse.materialize_table
    monkeypatch.setattr(warehouse, "materialize_table", watched)
    before = spark.conf.get(METHOD_LIMIT)
    month = spark.sql("select '' unique_row_id, '' filename, timestamp_ntz'2024-01-30 08:00:00' at")
    month.write.parquet(f"{tmp_path}/month")
    load = merge.TripLoad(month.schema, ["at"], "at")
    target = merge.work_table(spark, "compiled_month", load.schema)
    warehouse.load_warehouse_month(spark, f"{tmp_path}/month", "m", load, target, f"{tmp_path}/copy", "compiled_month")
    assert target.read(spark).count() == 1
    assert limits == [8000] and spark.conf.get(METHOD_LIMIT) == before
