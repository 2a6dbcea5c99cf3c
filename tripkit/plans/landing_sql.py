"""Reference SQL (DuckDB dialect) stating what the landing-preparation queries return."""

_YELLOW = """VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
    mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge"""

UNION_DRIFTING_SCHEMAS = f"""
    SELECT {_YELLOW}, CAST(NULL AS TIMESTAMP) AS lpep_pickup_datetime,
           CAST(NULL AS TIMESTAMP) AS lpep_dropoff_datetime, CAST(NULL AS DOUBLE) AS ehail_fee,
           CAST(NULL AS BIGINT) AS trip_type
    FROM yellow_trips
    UNION ALL
    SELECT VendorID, NULL, NULL, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag,
           PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
           tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
           lpep_pickup_datetime, lpep_dropoff_datetime, ehail_fee, trip_type
    FROM green_trips"""

SNAKE_CASE_COLUMNS = """
    SELECT VendorID AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
           trip_distance, RatecodeID AS ratecode_id, store_and_fwd_flag,
           PULocationID AS pu_location_id, DOLocationID AS do_location_id, payment_type,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
           total_amount, congestion_surcharge
    FROM yellow_trips"""


def _text(ts: str) -> str:
    return (f"CASE WHEN microsecond({ts}) % 1000000 = 0 THEN strftime({ts}, '%Y-%m-%d %H:%M:%S') "
            f"ELSE strftime({ts}, '%Y-%m-%d %H:%M:%S.%f') END")


STRINGIFY_TEMPORALS = f"""
    SELECT VendorID, {_text('lpep_pickup_datetime')} AS lpep_pickup_datetime,
           {_text('lpep_dropoff_datetime')} AS lpep_dropoff_datetime, store_and_fwd_flag,
           RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount,
           extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
           total_amount, payment_type, trip_type, congestion_surcharge
    FROM green_trips"""

TAG_LINEAGE = f"""
    SELECT {_YELLOW}, '2024-02-01T06:00:00.000000' AS extracted_at,
           'yellow_tripdata_2023-12.parquet' AS _source_url, 'yellow' AS taxi_type
    FROM yellow_trips"""

PAYMENT_NAME_LOOKUP = f"""
    SELECT {", ".join("y." + c.strip() for c in _YELLOW.split(","))},
           coalesce(p.payment_type_name, 'unknown') AS payment_type_name
    FROM yellow_trips y LEFT JOIN payment_types p ON y.payment_type = p.payment_type_id"""

APPEND_TRIP_BATCHES = "SELECT * FROM landing_trips UNION ALL SELECT * FROM landing_trips"
