"""Reference SQL (DuckDB dialect) stating what the star-schema queries return.

Each constant reads the source tables as views named after them. Tests run
the constant in DuckDB and compare the rows with the Spark job's result.
"""

_MONEY = "DECIMAL(38,9)"


def _staging(source: str, pickup: str, dropoff: str, trip_type: str, ehail: str) -> str:
    return f"""
    SELECT CAST(VendorID AS BIGINT) AS vendor_id, CAST(RatecodeID AS BIGINT) AS rate_code_id,
           CAST(PULocationID AS BIGINT) AS pu_location_id,
           CAST(DOLocationID AS BIGINT) AS do_location_id,
           {pickup} AS pickup_datetime, {dropoff} AS dropoff_datetime,
           store_and_fwd_flag, CAST(passenger_count AS BIGINT) AS passenger_count,
           CAST(trip_distance AS DOUBLE) AS trip_distance, CAST({trip_type} AS BIGINT) AS trip_type,
           CAST(fare_amount AS {_MONEY}) AS fare_amount, CAST(extra AS {_MONEY}) AS extra,
           CAST(mta_tax AS {_MONEY}) AS mta_tax, CAST(tip_amount AS {_MONEY}) AS tip_amount,
           CAST(tolls_amount AS {_MONEY}) AS tolls_amount, CAST({ehail} AS {_MONEY}) AS ehail_fee,
           CAST(improvement_surcharge AS {_MONEY}) AS improvement_surcharge,
           CAST(total_amount AS {_MONEY}) AS total_amount,
           CAST(payment_type AS BIGINT) AS payment_type
    FROM {source}
    WHERE VendorID IS NOT NULL"""


STG_YELLOW_TRIPS = _staging("yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                            "1", "NULL")
STG_GREEN_TRIPS = _staging("green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime",
                           "trip_type", "ehail_fee")

STG_FHV_TRIPS = """
    SELECT dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime,
           CAST(PUlocationID AS BIGINT) AS pu_location_id,
           CAST(DOlocationID AS BIGINT) AS do_location_id,
           CAST(SR_Flag AS BIGINT) AS sr_flag, Affiliated_base_number AS affiliated_base_number
    FROM fhv_trips"""

TRIPS_UNIONED = f"""
    SELECT *, 'yellow' AS service_type FROM ({STG_YELLOW_TRIPS})
    UNION ALL
    SELECT *, 'green' AS service_type FROM ({STG_GREEN_TRIPS})"""

DIM_ZONES = """
    SELECT CAST(LocationID AS BIGINT) AS location_id, Borough AS borough, Zone AS zone,
           service_zone
    FROM taxi_zones"""

VENDOR_NAME = """CASE WHEN vendor_id = 1 THEN 'Creative Mobile Technologies'
                      WHEN vendor_id = 2 THEN 'Verifone Inc.' ELSE 'Unknown Vendor' END"""

DIM_VENDORS = f"""
    SELECT vendor_id, {VENDOR_NAME} AS vendor_name
    FROM (SELECT DISTINCT vendor_id FROM ({TRIPS_UNIONED}) WHERE vendor_id IS NOT NULL)"""

FCT_TRIPS = f"""
    SELECT t.vendor_id, v.vendor_name, t.service_type, t.rate_code_id, t.pu_location_id,
           pz.zone AS pickup_zone, t.do_location_id, dz.zone AS dropoff_zone,
           t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count,
           t.trip_distance, t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
           t.tolls_amount, t.ehail_fee, t.improvement_surcharge, t.total_amount, t.payment_type,
           date_sub('second', t.pickup_datetime, t.dropoff_datetime) AS trip_duration
    FROM ({TRIPS_UNIONED}) t
    JOIN ({DIM_VENDORS}) v ON t.vendor_id = v.vendor_id
    JOIN ({DIM_ZONES}) pz ON t.pu_location_id = pz.location_id
    JOIN ({DIM_ZONES}) dz ON t.do_location_id = dz.location_id"""

MONTHLY_ZONE_REVENUE = f"""
    SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
           pu_location_id, pickup_zone,
           CAST(sum(total_amount) AS {_MONEY}) AS revenue_monthly_total_amount,
           count(*) AS total_monthly_trips
    FROM ({FCT_TRIPS})
    GROUP BY ALL"""

ACCEPTED_PAYMENT_CODES = f"""
    SELECT 'stg_yellow_trips' AS table_name, 'payment_type' AS column_name,
           'accepted_values' AS check_name,
           count(*) FILTER (WHERE payment_type NOT IN (1, 2, 3, 4, 5)) AS observed,
           CAST(0 AS BIGINT) AS expected,
           count(*) FILTER (WHERE payment_type NOT IN (1, 2, 3, 4, 5)) = 0 AS passed
    FROM ({STG_YELLOW_TRIPS})
    UNION ALL
    SELECT 'stg_green_trips', 'payment_type', 'accepted_values',
           count(*) FILTER (WHERE payment_type NOT IN (1, 2, 3, 4, 5)), 0,
           count(*) FILTER (WHERE payment_type NOT IN (1, 2, 3, 4, 5)) = 0
    FROM ({STG_GREEN_TRIPS})"""
