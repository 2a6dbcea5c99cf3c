"""Column layouts of the raw trip tables, the lookups and the conformed outputs."""

from __future__ import annotations

from pyspark.sql import types as T

LONG, INT, DOUBLE, STRING = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
TS, DATE, BOOL = T.TimestampNTZType(), T.DateType(), T.BooleanType()
MONEY = T.DecimalType(38, 9)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw yellow-cab trips, 18 columns in source order.
YELLOW_RAW = struct(
    ("VendorID", LONG), ("tpep_pickup_datetime", TS), ("tpep_dropoff_datetime", TS),
    ("passenger_count", LONG), ("trip_distance", DOUBLE), ("RatecodeID", LONG),
    ("store_and_fwd_flag", STRING), ("PULocationID", LONG), ("DOLocationID", LONG),
    ("payment_type", LONG), ("fare_amount", DOUBLE), ("extra", DOUBLE), ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE), ("tolls_amount", DOUBLE), ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE), ("congestion_surcharge", DOUBLE),
)

# Raw green-cab trips, 20 columns in their own source order.
GREEN_RAW = struct(
    ("VendorID", LONG), ("lpep_pickup_datetime", TS), ("lpep_dropoff_datetime", TS),
    ("store_and_fwd_flag", STRING), ("RatecodeID", LONG), ("PULocationID", LONG),
    ("DOLocationID", LONG), ("passenger_count", LONG), ("trip_distance", DOUBLE),
    ("fare_amount", DOUBLE), ("extra", DOUBLE), ("mta_tax", DOUBLE), ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE), ("ehail_fee", DOUBLE), ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE), ("payment_type", LONG), ("trip_type", LONG),
    ("congestion_surcharge", DOUBLE),
)

# Raw for-hire-vehicle trips.
FHV_RAW = struct(
    ("dispatching_base_num", STRING), ("pickup_datetime", TS), ("dropOff_datetime", TS),
    ("PUlocationID", LONG), ("DOlocationID", LONG), ("SR_Flag", LONG),
    ("Affiliated_base_number", STRING),
)

TAXI_ZONES = struct(("LocationID", LONG), ("Borough", STRING), ("Zone", STRING),
                    ("service_zone", STRING))

PAYMENT_TYPES = struct(("payment_type_id", INT), ("payment_type_name", STRING))

# The append-only landing table: raw columns in snake case, times as text, lineage last.
LANDING = struct(
    ("vendor_id", LONG), ("tpep_pickup_datetime", STRING), ("tpep_dropoff_datetime", STRING),
    ("lpep_pickup_datetime", STRING), ("lpep_dropoff_datetime", STRING),
    ("passenger_count", DOUBLE), ("trip_distance", DOUBLE), ("ratecode_id", DOUBLE),
    ("store_and_fwd_flag", STRING), ("pu_location_id", LONG), ("do_location_id", LONG),
    ("payment_type", LONG), ("fare_amount", DOUBLE), ("extra", DOUBLE), ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE), ("tolls_amount", DOUBLE), ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE), ("congestion_surcharge", DOUBLE), ("ehail_fee", DOUBLE),
    ("trip_type", DOUBLE), ("extracted_at", STRING), ("_source_url", STRING),
    ("taxi_type", STRING),
)

TRIP_FILES = struct(
    ("file_id", LONG), ("taxi_type", STRING), ("period", STRING), ("chunk", INT),
    ("mirror_rank", INT), ("file_format", STRING), ("uri", STRING), ("http_status", INT),
    ("attempts", INT), ("byte_size", LONG), ("parse_ok", BOOL), ("listed_at", TS),
)

# Contents of the listed files as text; line 1 is the header.
TRIP_FILE_LINES = struct(("file_id", LONG), ("line_number", LONG), ("line", STRING))

CSV_LINES = struct(("file_name", STRING), ("line_number", LONG), ("line", STRING))

# Every stored table by name, as the loading jobs declare it.
DECLARED = {
    "yellow_trips": YELLOW_RAW,
    "green_trips": GREEN_RAW,
    "fhv_trips": FHV_RAW,
    "taxi_zones": TAXI_ZONES,
    "payment_types": PAYMENT_TYPES,
    "landing_trips": LANDING,
    "uploaded_trips": LANDING,
    "trip_files": TRIP_FILES,
    "trip_file_lines": TRIP_FILE_LINES,
    "csv_lines": CSV_LINES,
}

# Money columns of the star-schema staging, in staging order.
MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "ehail_fee", "improvement_surcharge", "total_amount"]

# The trip key of the daily pipeline: a trip has no ID, so these identify it.
TRIP_KEY = ["vendor_id", "pickup_datetime", "pu_location_id", "do_location_id", "total_amount"]
