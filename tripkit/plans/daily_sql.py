"""Reference SQL (DuckDB dialect) stating what the daily-pipeline queries return."""


def _typed(extracted_at: str) -> str:
    return f"""
    SELECT CAST(vendor_id AS INTEGER) AS vendor_id,
           coalesce(TRY_CAST(tpep_pickup_datetime AS TIMESTAMP),
                    TRY_CAST(lpep_pickup_datetime AS TIMESTAMP)) AS pickup_datetime,
           coalesce(TRY_CAST(tpep_dropoff_datetime AS TIMESTAMP),
                    TRY_CAST(lpep_dropoff_datetime AS TIMESTAMP)) AS dropoff_datetime,
           CAST(round_even(passenger_count, 0) AS INTEGER) AS passenger_count,
           trip_distance,
           CAST(round_even(ratecode_id, 0) AS INTEGER) AS ratecode_id,
           store_and_fwd_flag,
           CAST(pu_location_id AS INTEGER) AS pu_location_id,
           CAST(do_location_id AS INTEGER) AS do_location_id,
           CAST(payment_type AS INTEGER) AS payment_type,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
           total_amount, congestion_surcharge, ehail_fee,
           CAST(round_even(trip_type, 0) AS INTEGER) AS trip_type,
           {extracted_at} AS extracted_at, _source_url, taxi_type
    FROM landing_trips"""


CONFORM_LANDING_TYPES = _typed("TRY_CAST(extracted_at AS TIMESTAMP)")

_KEY = "vendor_id, pickup_datetime, pu_location_id, do_location_id, total_amount"
_ORDER = """extracted_at DESC NULLS LAST, _source_url NULLS FIRST, taxi_type NULLS FIRST,
    dropoff_datetime NULLS FIRST, passenger_count NULLS FIRST, trip_distance NULLS FIRST,
    ratecode_id NULLS FIRST, store_and_fwd_flag NULLS FIRST, payment_type NULLS FIRST,
    fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST, tip_amount NULLS FIRST,
    tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST,
    congestion_surcharge NULLS FIRST, ehail_fee NULLS FIRST, trip_type NULLS FIRST"""

LATEST_TRIP_DELIVERIES = f"""
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY {_ORDER}) AS rn
        FROM ({CONFORM_LANDING_TYPES}))
    WHERE rn = 1"""

_STAGED_COLUMNS = """vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
    ratecode_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount,
    extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
    congestion_surcharge, extracted_at, _source_url, taxi_type"""


def staged_trips(start: str = "2022-03-01 00:00:00", end: str = "2022-04-01 00:00:00") -> str:
    return f"""
    SELECT {_STAGED_COLUMNS} FROM (
        SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY {_ORDER}) AS rn
        FROM ({_typed("extracted_at")})
        WHERE pickup_datetime >= TIMESTAMP '{start}' AND pickup_datetime < TIMESTAMP '{end}')
    WHERE rn = 1"""


STAGED_TRIPS = staged_trips()


def _exact_sum(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(38,9))) AS DOUBLE)"


def daily_trips_report(start: str = "2022-03-01 00:00:00",
                       end: str = "2022-04-01 00:00:00") -> str:
    return f"""
    SELECT CAST(s.pickup_datetime AS DATE) AS trip_date, s.taxi_type,
           coalesce(p.payment_type_name, 'unknown') AS payment_type_name,
           count(*) AS trip_count,
           CAST(sum(s.passenger_count) AS BIGINT) AS total_passengers,
           {_exact_sum('s.trip_distance')} AS total_distance,
           {_exact_sum('s.fare_amount')} AS total_fare,
           {_exact_sum('s.tip_amount')} AS total_tips,
           {_exact_sum('s.fare_amount + s.tip_amount')} AS total_revenue,
           {_exact_sum('s.fare_amount')} / count(s.fare_amount) AS avg_fare,
           {_exact_sum('s.trip_distance')} / count(s.trip_distance) AS avg_trip_distance,
           CAST(sum(s.passenger_count) AS DOUBLE) / count(s.passenger_count) AS avg_passengers
    FROM ({staged_trips(start, end)}) s
    LEFT JOIN payment_types p ON s.payment_type = p.payment_type_id
    GROUP BY 1, 2, 3"""


DAILY_TRIPS_REPORT = daily_trips_report()

STAGING_QUALITY_CHECKS = f"""
    SELECT 'staged_trips' AS table_name, 'pickup_datetime' AS column_name,
           'not_null' AS check_name, count(*) FILTER (WHERE pickup_datetime IS NULL) AS observed,
           CAST(0 AS BIGINT) AS expected,
           count(*) FILTER (WHERE pickup_datetime IS NULL) = 0 AS passed
    FROM ({STAGED_TRIPS})
    UNION ALL
    SELECT 'staged_trips', NULL, 'non_negative_total_amount',
           count(*) FILTER (WHERE total_amount < 0), 0,
           count(*) FILTER (WHERE total_amount < 0) = 0
    FROM ({STAGED_TRIPS})"""


def _check(column: str, name: str, failing: str, source: str, table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{name}' AS check_name,
           count(*) FILTER (WHERE {failing}) AS observed, CAST(0 AS BIGINT) AS expected,
           count(*) FILTER (WHERE {failing}) = 0 AS passed
    FROM ({source})"""


_MEASURES = ["total_passengers", "total_distance", "total_fare", "total_tips", "total_revenue",
             "avg_fare", "avg_trip_distance", "avg_passengers"]

REPORT_QUALITY_CHECKS = " UNION ALL ".join(
    [_check("trip_count", "positive", "trip_count <= 0", DAILY_TRIPS_REPORT, "daily_trips_report")]
    + [_check(m, "non_negative", f"{m} < 0", DAILY_TRIPS_REPORT, "daily_trips_report")
       for m in _MEASURES])

PAYMENT_LOOKUP_CHECKS = f"""
    {_check("payment_type_id", "not_null", "payment_type_id IS NULL", "payment_types", "payment_types")}
    UNION ALL
    SELECT 'payment_types', 'payment_type_id', 'unique',
           count(payment_type_id) - count(DISTINCT payment_type_id), 0,
           count(payment_type_id) - count(DISTINCT payment_type_id) = 0
    FROM payment_types
    UNION ALL
    {_check("payment_type_name", "not_null", "payment_type_name IS NULL", "payment_types", "payment_types")}"""

DIM_PAYMENT_TYPES = """
    SELECT CAST(payment_type_id AS INTEGER) AS payment_type_id, payment_type_name
    FROM payment_types"""

TOP_PAYMENT_TYPES = f"""
    SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, payment_type_name) AS INTEGER) AS rank,
           payment_type_name, trip_count
    FROM (SELECT coalesce(p.payment_type_name, 'unknown') AS payment_type_name,
                 count(*) AS trip_count
          FROM ({STAGED_TRIPS}) s
          LEFT JOIN payment_types p ON s.payment_type = p.payment_type_id
          GROUP BY 1)
    ORDER BY trip_count DESC, payment_type_name
    LIMIT 10"""

# Window replacement of March inside a table staged over February to April
# equals staging over February to April in one run.
STAGED_TRIPS_INCREMENTAL = staged_trips("2022-02-01 00:00:00", "2022-05-01 00:00:00")

# Month-by-month replacement over 2022 and 2023 equals one staging run over the span.
MONTHLY_BACKFILL_REPLAY = staged_trips("2022-01-01 00:00:00", "2024-01-01 00:00:00")
