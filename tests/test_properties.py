"""Properties of the loads over random small batches."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from taxilake.loads.merge import TripLoad, merge_insert_new
from taxilake.loads.partitions import PartitionedTable
from taxilake.operators.relational import dedup_by_key

KEYED = T.StructType([T.StructField("unique_row_id", T.StringType()), T.StructField("filename", T.StringType()),
                      T.StructField("pickup", T.TimestampNTZType())])
LOAD = TripLoad(KEYED, ["unique_row_id"], "pickup")
DAY = dt.datetime(2024, 3, 5, 9)

rows = st.lists(st.tuples(st.sampled_from("abcdef"), st.sampled_from(["f1", "f2", "f3"])), max_size=25)


def sequential(batch):
    """Loading each file in name order into an empty table, one after another."""
    held, out = set(), []
    for name in sorted({f for _, f in batch}):
        new = [(k, f) for k, f in batch if f == name and k not in held]
        out += new
        held |= {k for k, _ in new}
    return Counter(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=rows)
def test_one_job_backfill_equals_sequential_loading_and_reruns_add_nothing(spark, tmp_path_factory, batch):
    folder = tmp_path_factory.mktemp("prop")
    target = PartitionedTable(f"taxilake_work.prop_{abs(hash(str(folder))) % 10**9}", str(folder / "t"),
                              KEYED, "pickup_date")
    target.create_if_absent(spark)
    df = spark.createDataFrame([(k, f, DAY) for k, f in batch], KEYED)
    for _ in range(2):
        merge_insert_new(df, target, LOAD, first_file_only=True)
        got = Counter((r.unique_row_id, r.filename) for r in target.read(spark).collect())
        assert got == sequential(batch)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-5, 5))), min_size=1,
                       max_size=30),
       parts=st.integers(1, 6))
def test_first_row_per_key_ignores_order_and_partitioning(spark, values, parts):
    df = spark.createDataFrame(values, "k int, v int")
    want = {}
    for k, v in values:
        best = want.get(k, "unset")
        if best == "unset" or (best is None and v is not None) or (v is not None and best is not None and v < best):
            want[k] = v
    got = {r.k: r.v for r in dedup_by_key(df.repartition(parts), ["k"]).collect()}
    assert got == want
