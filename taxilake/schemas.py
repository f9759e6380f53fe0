"""Table schemas and fixed lookup values of the trip warehouse.

Raw schemas describe the monthly files as they land. Declared schemas are the
types a loader binds to, column by column, when it reads a file. Staged and
target schemas are what the warehouse stores.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "binary": T.BinaryType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(38,9)": T.DecimalType(38, 9),
}


def _fields(spec: str) -> T.StructType:
    """Builds a StructType of nullable fields from ``name type, name type, ...``.

    Only the handful of types above occur, so no session is needed to build
    the schemas at import time.
    """
    fields = []
    for part in spec.replace("decimal(38,9)", "decimal(38;9)").split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.replace(";", ",")], True))
    return T.StructType(fields)


# Raw yellow trips: the 18 columns of a monthly CSV, the airport fee that later
# months carry, and the name of the file the row came from.
YELLOW_RAW = _fields(
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, "
    "extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double, "
    "airport_fee double, source_file string"
)

# The 18-column schema a yellow CSV file is read with, bound by position.
YELLOW_DECLARED = _fields(
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, "
    "extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double"
)

# Yellow columns with fixed types for the lake: codes as 64-bit integers.
YELLOW_LAKE = _fields(
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, "
    "extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double, "
    "airport_fee double"
)

# Raw green trips: times are epoch nanoseconds of the wall clock.
GREEN_RAW = _fields(
    "VendorID bigint, lpep_pickup_datetime bigint, lpep_dropoff_datetime bigint, "
    "store_and_fwd_flag string, RatecodeID bigint, PULocationID bigint, DOLocationID bigint, "
    "passenger_count bigint, trip_distance double, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
    "improvement_surcharge double, total_amount double, payment_type bigint, trip_type bigint, "
    "congestion_surcharge double, source_file string"
)

# The 20 declared green columns, in file order, with wall-clock timestamps.
GREEN_DECLARED = _fields(
    "VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID bigint, PULocationID bigint, DOLocationID bigint, "
    "passenger_count bigint, trip_distance double, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
    "improvement_surcharge double, total_amount double, payment_type bigint, trip_type bigint, "
    "congestion_surcharge double"
)

# The fixed green lake schema: the declared columns plus the airport fee.
GREEN_LAKE = T.StructType(GREEN_DECLARED.fields + [T.StructField("airport_fee", T.DoubleType())])

# For-hire dispatches as they land: times are text.
FHV_RAW = _fields(
    "dispatching_base_num string, pickup_datetime string, dropOff_datetime string, "
    "PUlocationID bigint, DOlocationID bigint, SR_Flag bigint, Affiliated_base_number string, "
    "source_file string"
)

# High-volume for-hire trips: the declared seven columns.
HVFHV_DECLARED = _fields(
    "hvfhs_license_num string, dispatching_base_num string, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, SR_Flag string"
)

ZONES = _fields("LocationID int, Borough string, Zone string, service_zone string")
ZONE_COLUMNS = ["location_id", "borough", "zone", "service_zone"]

PAYMENT_TYPES = _fields("payment_type_id bigint, payment_type_name string")

# The common 22 columns of staged green and yellow trips.
STAGED_TRIPS = _fields(
    "vendorid bigint, ratecodeid bigint, pickup_locationid bigint, dropoff_locationid bigint, "
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, store_and_fwd_flag string, "
    "passenger_count bigint, trip_distance decimal(38,9), trip_type bigint, "
    "fare_amount decimal(38,9), extra decimal(38,9), mta_tax decimal(38,9), "
    "tip_amount decimal(38,9), tolls_amount decimal(38,9), ehail_fee decimal(38,9), "
    "improvement_surcharge decimal(38,9), total_amount decimal(38,9), payment_type bigint, "
    "payment_type_description string, congestion_surcharge decimal(38,9), "
    "airport_fee decimal(38,9)"
)

# Cumulative yellow table of the row-store load: fingerprint, file name, ids as text.
YELLOW_TARGET = _fields(
    "unique_row_id string, filename string, VendorID string, "
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count int, trip_distance double, RatecodeID string, store_and_fwd_flag string, "
    "PULocationID string, DOLocationID string, payment_type int, fare_amount double, "
    "extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double"
)

# Cumulative green table of the row-store load.
GREEN_TARGET = _fields(
    "unique_row_id string, filename string, VendorID string, "
    "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID string, PULocationID string, DOLocationID string, "
    "passenger_count int, trip_distance double, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
    "improvement_surcharge double, total_amount double, payment_type int, trip_type int, "
    "congestion_surcharge double"
)

# Cumulative yellow table of the warehouse load: binary fingerprint, decimal money.
YELLOW_WAREHOUSE = _fields(
    "unique_row_id binary, filename string, VendorID string, "
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance decimal(38,9), RatecodeID string, "
    "store_and_fwd_flag string, PULocationID string, DOLocationID string, payment_type bigint, "
    "fare_amount decimal(38,9), extra decimal(38,9), mta_tax decimal(38,9), "
    "tip_amount decimal(38,9), tolls_amount decimal(38,9), improvement_surcharge decimal(38,9), "
    "total_amount decimal(38,9), congestion_surcharge decimal(38,9)"
)

# Cumulative green table of the warehouse load.
GREEN_WAREHOUSE = _fields(
    "unique_row_id binary, filename string, VendorID string, "
    "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID string, PULocationID string, DOLocationID string, "
    "passenger_count bigint, trip_distance decimal(38,9), fare_amount decimal(38,9), "
    "extra decimal(38,9), mta_tax decimal(38,9), tip_amount decimal(38,9), "
    "tolls_amount decimal(38,9), ehail_fee decimal(38,9), improvement_surcharge decimal(38,9), "
    "total_amount decimal(38,9), payment_type bigint, trip_type string, "
    "congestion_surcharge decimal(38,9)"
)

# Columns kept when monthly files of both street-hail services are stacked. The
# last one exists only in files of 2025 and later.
STACKED_MONTHS = _fields(
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "lpep_pickup_datetime bigint, lpep_dropoff_datetime bigint, PULocationID bigint, "
    "DOLocationID bigint, passenger_count double, payment_type bigint, fare_amount double, "
    "trip_type bigint, airport_fee double, cbd_congestion_fee double"
)

# Bike rides inside the zipped monthly exports, as typed after parsing.
BIKE_RIDES = _fields(
    "ride_id string, rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "start_station_name string, start_station_id string, end_station_name string, "
    "end_station_id string, start_lat double, start_lng double, end_lat double, end_lng double, "
    "member_casual string"
)

# Product records inside the JSON documents.
PRODUCT_RECORDS = _fields(
    "doc_id bigint, position int, id bigint, title string, brand string, price double, "
    "category string"
)

# The current record of each product, with the document it came in.
PRODUCT_CATALOG = _fields(
    "id bigint, title string, brand string, price double, category string, doc_id bigint, "
    "position int, received_at timestamp_ntz, received_date date"
)

# The seven fields of the row-store trip fingerprint, yellow and green.
YELLOW_IDENTITY = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
    "PULocationID", "DOLocationID", "fare_amount", "trip_distance",
]
GREEN_IDENTITY = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime",
    "PULocationID", "DOLocationID", "fare_amount", "trip_distance",
]

# Payment code descriptions used by the staging models: codes 1 to 6; every
# other code, NULL included, is described as "Other".
PAYMENT_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_DESCRIPTION_OTHER = "Other"

# Vendor names of the vendor dimension: 1 and 2 are named, any other id is "Unknown".
DIM_VENDOR_NAMES = {
    1: "Creative Mobile Technologies, LLC",
    2: "VeriFone Inc.",
}
DIM_VENDOR_OTHER = "Unknown"

# Vendor names of the seed mapping: ids 1, 2 and 4; any other id maps to NULL.
SEED_VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}

# Payment lookup rows (code 0 to 6), as the payment seed holds them.
PAYMENT_LOOKUP = {
    0: "flex_fare",
    1: "credit_card",
    2: "cash",
    3: "no_charge",
    4: "dispute",
    5: "unknown",
    6: "voided_trip",
}

# The trip fact: the staged columns without the payment description, keyed by trip_id.
FACT_TRIPS = _fields(
    "trip_id string, service_type string, vendorid bigint, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, pickup_locationid bigint, dropoff_locationid bigint, "
    "ratecodeid bigint, passenger_count bigint, trip_distance decimal(38,9), trip_type bigint, "
    "fare_amount decimal(38,9), extra decimal(38,9), mta_tax decimal(38,9), "
    "tip_amount decimal(38,9), tolls_amount decimal(38,9), ehail_fee decimal(38,9), "
    "improvement_surcharge decimal(38,9), total_amount decimal(38,9), payment_type bigint, "
    "store_and_fwd_flag string, congestion_surcharge decimal(38,9), airport_fee decimal(38,9)"
)

# Monthly zone revenue.
ZONE_REVENUE = _fields(
    "service_type string, revenue_year int, revenue_month int, pickup_locationid bigint, "
    "pickup_zone string, pickup_borough string, total_trips bigint, total_passengers bigint, "
    "total_fare_amount decimal(38,9), total_extra decimal(38,9), total_mta_tax decimal(38,9), "
    "total_tip_amount decimal(38,9), total_tolls_amount decimal(38,9), "
    "total_improvement_surcharge decimal(38,9), total_revenue decimal(38,9), avg_fare_amount double"
)
