"""Reading a range of monthly files from a folder."""

from __future__ import annotations

import datetime as dt
import logging

import pytest

from taxilake.schemas import STACKED_MONTHS
from taxilake.sources.files import scan_month_folder

RANGE = (dt.date(2024, 1, 1), dt.date(2024, 3, 31))


def stack(spark, folder):
    return scan_month_folder(spark, folder, ("yellow", "green"), *RANGE, STACKED_MONTHS, optional=("cbd_congestion_fee",))


def test_differing_files_are_stacked_and_missing_ones_skipped(spark, scratch, caplog):
    files = {
        "yellow_tripdata_2024-01": "select 1.5D fare_amount, 2L pulocationid, 'x' other",
        "yellow_tripdata_2024-02": "select 7L PULocationID, 2.5D airport_fee, 3.5D fare_amount",
        "yellow_tripdata_2024-04": "select 9.0D fare_amount",
        "green_tripdata_2024-03": "select 4L passenger_count, 5L lpep_pickup_datetime",
    }
    for name, sql in files.items():
        spark.sql(sql).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    with caplog.at_level(logging.WARNING):
        got = stack(spark, scratch)
    assert len(caplog.records) == 3
    assert got.columns == ["taxi_type", "lpep_pickup_datetime", "PULocationID", "passenger_count", "fare_amount", "airport_fee"]
    assert sorted(map(tuple, got.collect()), key=str) == [
        ("green", 5, None, 4.0, None, None), ("yellow", None, 2, None, 1.5, None), ("yellow", None, 7, None, 3.5, 2.5)]


def test_no_file_gives_an_empty_table(spark, scratch):
    got = stack(spark, f"{scratch}/absent")
    assert got.columns == ["taxi_type", *STACKED_MONTHS.names[:-1]] and got.count() == 0


def test_unreadable_file_fails(spark, tmp_path):
    (tmp_path / "green_tripdata_2024-02.parquet").write_bytes(b"not a Parquet file, written by this test")
    with pytest.raises(Exception, match="(?i)footer|parquet"):
        stack(spark, str(tmp_path)).collect()
