"""Daily demand and travel times against plain Python over the trip fact."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest
from compare import data_root

from taxilake.jobs import demand


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_forecast_is_near_what_happened(spark, tables):
    folder = os.path.join(data_root(), tables)
    daily = defaultdict(dict)
    for r in demand.zone_daily_demand(spark, folder).collect():
        daily[r.location_id][r.pickup_date] = r.trips
    cut = dt.date(2024, 12, 1)
    error = plain = 0.0
    rows = demand.zone_demand_forecast(spark, folder).collect()
    assert len(rows) == 31 * len(daily) == len({(r.location_id, r.pickup_date) for r in rows})
    for r in rows:
        known = [n for day, n in daily[r.location_id].items() if day < cut]
        assert r.actual_trips == daily[r.location_id][r.pickup_date] and r.forecast_trips >= 0
        error += (r.forecast_trips - r.actual_trips) ** 2
        plain += (sum(known) / len(known) - r.actual_trips) ** 2
    assert error <= 1.1 * plain
