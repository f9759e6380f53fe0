"""Zipped ride exports against a brute-force unzip in Python."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import zipfile

import pytest
from compare import assert_same_rows, data_root, duck_rows

from taxilake.jobs import documents
from taxilake.sources.archives import extract_zip_csv

COLUMNS = ["ride_id", "rideable_type", "started_at", "ended_at", "start_station_name", "start_station_id",
           "end_station_name", "end_station_id", "start_lat", "start_lng", "end_lat", "end_lng", "member_casual"]


def typed(name, v):
    if v == "":
        return None
    if name in ("started_at", "ended_at"):
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    if name.endswith(("_lat", "_lng")):
        return float(v)
    return v


def python_rides(archives):
    out = []
    for name, payload in archives:
        with zipfile.ZipFile(io.BytesIO(payload)) as zf:
            for member in zf.namelist():
                if not member.endswith(".csv") or member.startswith("__"):
                    continue
                rows = list(csv.DictReader(io.StringIO(zf.read(member).decode("utf-8"))))
                out += [(name, member, *[typed(c, r.get(c, "")) for c in COLUMNS]) for r in rows]
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_bike_archive_rides(spark, tables):
    folder = os.path.join(data_root(), tables)
    _, archives = duck_rows(folder, "SELECT archive_name, payload FROM ride_archives")
    want = python_rides(archives)
    assert want
    assert_same_rows(documents.bike_archive_rides(spark, folder), want)


def test_members_filtered_and_quoted_fields(spark):
    # made-up archive for the test: a data member, a resource fork and a notes file
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("a.csv", ",".join(COLUMNS) + "\n"
                    'R1,electric_bike,2024-01-01 10:00:00,2024-01-01 10:05:00,"Main St, North",,,,'
                    "41.9,-87.6,,,member\n")
        zf.writestr("__MACOSX/._a.csv", "not csv")
        zf.writestr("notes.txt", "hello")
    df = spark.createDataFrame([("rides_202401_b01.zip", bytearray(buf.getvalue()))], "archive_name string, payload binary")
    rows = extract_zip_csv(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.member_name == "a.csv" and r.start_station_name == "Main St, North"
    assert r.start_station_id is None and r.end_lat is None and r.start_lat == 41.9
