"""Counts over the player profiles."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import Check, check_custom, check_suite
from ..operators.relational import count_by
from ..sinks.tables import materialize_table
from ..workspace import run_folder
from .common import read_table

log = logging.getLogger(__name__)

# Checks declared for the stored counts.
COUNT_CHECKS = [
    Check("not_null", "name"),
    Check("unique", "name"),
    Check("not_null", "player_count"),
    Check("positive", "player_count"),
]


def check_player_counts(counts: DataFrame) -> DataFrame:
    """The report of all checks of the stored counts; it removes no rows."""
    return check_suite(counts, COUNT_CHECKS).unionByName(
        check_custom(counts, "row_count_above_one", "SELECT count(*) > 1 FROM {t}", 1))


def player_trip_counts(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Players per name exactly as written, stored as a table that replaces any earlier one at ``path``.

    Players without a name form one row. The outcome of each check is logged.
    """
    counted = count_by(read_table(spark, root, "players"), ["name"], "player_count")
    counts = materialize_table(counted, path or f"{run_folder(spark, 'player_trip_counts')}/counts")
    for r in check_player_counts(counts).collect():
        log.log(logging.INFO if r.passed else logging.WARNING, "check %s(%s): %s, %d violations",
                r.check_name, r.column_name or "", "passed" if r.passed else "failed", r.violations)
    return counts
