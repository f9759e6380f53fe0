"""Declared data-quality checks of the trip and lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.quality import Check, check_custom, check_suite, check_unique
from ..schemas import YELLOW_IDENTITY
from .common import read_table

# Column checks declared for the yellow trip table.
YELLOW_CHECKS = [
    Check("not_null", "tpep_pickup_datetime"),
    Check("not_null", "VendorID"),
    Check("not_null", "PULocationID"),
    Check("positive", "passenger_count"),
    Check("non_negative", "fare_amount"),
    Check("non_negative", "total_amount"),
    Check("accepted_values", "payment_type", tuple(range(0, 7))),
    Check("accepted_values", "store_and_fwd_flag", ("Y", "N")),
]

# Checks declared for the payment lookup.
PAYMENT_CHECKS = [
    Check("not_null", "payment_type_id"),
    Check("unique", "payment_type_id"),
]


def trip_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Violations per declared column check of the yellow trip table, in one pass."""
    return check_suite(read_table(spark, root, "yellow_trips"), YELLOW_CHECKS)


def fingerprint_unique_check(spark: SparkSession, root: str) -> DataFrame:
    """Identity values of the seven-field trip fingerprint held by more than one row."""
    return check_unique(read_table(spark, root, "yellow_trips"), YELLOW_IDENTITY)


def payment_lookup_checks(spark: SparkSession, root: str) -> DataFrame:
    """The payment lookup's id is never NULL and never repeats."""
    return check_suite(read_table(spark, root, "payment_types"), PAYMENT_CHECKS)


def custom_row_count_check(spark: SparkSession, root: str) -> DataFrame:
    """The custom check ``count(*) > 1`` over yellow trips must equal 1, as written."""
    yellow = read_table(spark, root, "yellow_trips")
    return check_custom(yellow, "row_count_above_one", "SELECT count(*) > 1 FROM {t}", 1)
