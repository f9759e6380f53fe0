"""Station flows against plain Python over the unpacked rides."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from statistics import median

import pytest
from compare import assert_same_rows, data_root

from taxilake.jobs import rides
from taxilake.schemas import BIKE_RIDES
from taxilake.sources.archives import extract_zip_csv


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_station_daily_flows(spark, tables):
    folder = os.path.join(data_root(), tables)
    raw = extract_zip_csv(spark.read.parquet(f"{folder}/ride_archives.parquet")).select(*BIKE_RIDES.names)
    every = set(raw.collect())
    left, reached, names = Counter(), Counter(), defaultdict(set)
    for r in every:
        left[r.start_station_id, r.started_at and r.started_at.date()] += 1
        reached[r.end_station_id, r.ended_at and r.ended_at.date()] += 1
        for station, name in ((r.start_station_id, r.start_station_name), (r.end_station_id, r.end_station_name)):
            if station is not None and name is not None:
                names[station].add(name)
    want = {(s, d, min(names[s], default=None), left[s, d], reached[s, d], reached[s, d] - left[s, d]) for s, d in left.keys() | reached.keys()}
    got = rides.bike_station_daily_flows(spark, folder).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert sum(r.departures for r in got) == sum(r.arrivals for r in got) == len(every)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rider_patterns(spark, tables):
    folder = os.path.join(data_root(), tables)
    raw = extract_zip_csv(spark.read.parquet(f"{folder}/ride_archives.parquet")).select(*BIKE_RIDES.names)
    groups, riders = defaultdict(list), Counter()
    for r in set(raw.collect()):
        groups[r.member_casual, r.started_at and r.started_at.isoweekday(), r.started_at.hour if r.started_at else None].append(r)
        riders[r.member_casual] += 1
    want = []
    for key, own in groups.items():
        minutes = [(r.ended_at - r.started_at).total_seconds() / 60 for r in own if r.started_at and r.ended_at]
        trips = sum(r.start_station_id is not None and r.start_station_id == r.end_station_id for r in own)
        want.append((*key, len(own), len(own) / riders[key[0]], trips, median(minutes) if minutes else None))
    assert_same_rows(rides.bike_rider_patterns(spark, folder), want)
