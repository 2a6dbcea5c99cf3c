"""Reference SQL (DuckDB dialect) stating what the report and audit queries return."""

from tripkit.plans.daily_sql import CONFORM_LANDING_TYPES
from tripkit.plans.star_schema_sql import FCT_TRIPS, STG_FHV_TRIPS, TRIPS_UNIONED

_MONTH = "CAST(date_trunc('month', pickup_datetime) AS DATE)"


def _exact_sum(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(38,9))) AS DOUBLE)"


BOROUGH_MONTHLY_REVENUE = f"""
    SELECT {_MONTH} AS revenue_month, f.service_type, z.Borough AS borough,
           CAST(sum(f.total_amount) AS DECIMAL(38,9)) AS revenue, count(*) AS trips
    FROM ({FCT_TRIPS}) f JOIN taxi_zones z ON f.pu_location_id = z.LocationID
    GROUP BY ALL"""

ZONE_PAIR_MONTHLY_FLOWS = f"""
    SELECT {_MONTH} AS revenue_month, pu_location_id, do_location_id, count(*) AS trips,
           CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue,
           CAST(sum(trip_duration) AS DOUBLE) / count(trip_duration) AS avg_duration_seconds
    FROM ({FCT_TRIPS}) GROUP BY ALL"""

HOURLY_DEMAND_PROFILE = f"""
    SELECT service_type, CAST(isodow(pickup_datetime) AS INTEGER) AS weekday,
           CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
           {_exact_sum('trip_distance')} / count(trip_distance) AS avg_trip_distance
    FROM ({TRIPS_UNIONED})
    WHERE pickup_datetime >= TIMESTAMP '2022-01-01' AND pickup_datetime < TIMESTAMP '2024-01-01'
    GROUP BY ALL"""

DAILY_ZONE_TRIPS = f"""
    SELECT CAST(pickup_datetime AS DATE) AS pickup_date, service_type, pu_location_id,
           count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue
    FROM ({FCT_TRIPS}) GROUP BY ALL"""

VENDOR_MONTHLY_SUMMARY = f"""
    SELECT {_MONTH} AS revenue_month, service_type, vendor_id, vendor_name, count(*) AS trips,
           CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue,
           CAST(sum(trip_duration) AS DOUBLE) / count(trip_duration) AS avg_duration_seconds,
           count(*) FILTER (WHERE trip_duration < 0) AS negative_duration_trips
    FROM ({FCT_TRIPS}) GROUP BY ALL"""


def _rules(pickup: str, dropoff: str) -> dict[str, str]:
    return {
        "dropoff_before_pickup": f"coalesce({dropoff} < {pickup}, false)",
        "negative_total": "coalesce(total_amount < 0, false)",
        "null_pickup": f"{pickup} IS NULL",
        "null_vendor": "VendorID IS NULL",
        "outside_span": f"coalesce(NOT ({pickup} >= TIMESTAMP '2022-01-01' "
                        f"AND {pickup} < TIMESTAMP '2024-01-01'), false)",
        "rejected_payment": "coalesce(payment_type NOT IN (1, 2, 3, 4, 5), false)",
        "unknown_zone": "(PULocationID NOT IN (SELECT LocationID FROM taxi_zones) "
                        "OR PULocationID IS NULL "
                        "OR DOLocationID NOT IN (SELECT LocationID FROM taxi_zones) "
                        "OR DOLocationID IS NULL)",
    }


def _validation(table: str, service: str, pickup: str, dropoff: str) -> str:
    parts = [f"SELECT '{service}' AS service_type, '{name}' AS rule, "
             f"count(*) FILTER (WHERE {cond}) AS failing_rows FROM {table}"
             for name, cond in _rules(pickup, dropoff).items()]
    parts.append(f"SELECT '{service}', 'repeated_row', count(*) - count(DISTINCT r) "
                 f"FROM {table} r")
    return " UNION ALL ".join(parts)


TRIP_VALIDATION_COUNTS = (
    _validation("yellow_trips", "yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime")
    + " UNION ALL "
    + _validation("green_trips", "green", "lpep_pickup_datetime", "lpep_dropoff_datetime"))

_YELLOW_RULES = _rules("tpep_pickup_datetime", "tpep_dropoff_datetime")
_REASONS = "list_filter([" + ", ".join(
    f"CASE WHEN {cond} THEN '{name}' END" for name, cond in sorted(_YELLOW_RULES.items())
) + "], lambda x: x IS NOT NULL)"

QUARANTINE_BAD_TRIPS = f"""
    SELECT * FROM (SELECT *, {_REASONS} AS reasons FROM yellow_trips) WHERE len(reasons) > 0"""

_KEY = "vendor_id, pickup_datetime, pu_location_id, do_location_id, total_amount"

LANDING_RUN_SUMMARY = f"""
    WITH c AS ({CONFORM_LANDING_TYPES}),
    n AS (SELECT *, max(extracted_at) OVER (PARTITION BY {_KEY}) AS newest,
                 CAST(strptime(nullif(regexp_extract(_source_url, 'tripdata_(\\d{{4}}-\\d{{2}})', 1), '')
                               || '-01', '%Y-%m-%d') AS DATE) AS file_month
          FROM c)
    SELECT taxi_type, _source_url, extracted_at, file_month, count(*) AS rows,
           count(*) FILTER (WHERE pickup_datetime IS NULL) AS null_pickup_rows,
           count(*) FILTER (WHERE pickup_datetime < file_month) AS late_rows,
           count(*) FILTER (WHERE pickup_datetime < file_month
                            OR pickup_datetime >= file_month + INTERVAL 1 MONTH) AS out_of_month_rows,
           count(*) FILTER (WHERE extracted_at < newest) AS superseded_rows
    FROM n GROUP BY ALL"""

REPEATED_TRIP_KEYS = f"""
    SELECT {_KEY}, count(*) AS copies, count(DISTINCT extracted_at) AS deliveries
    FROM ({CONFORM_LANDING_TYPES}) GROUP BY ALL HAVING count(*) > 1"""

STRAY_PICKUP_YEARS = """
    SELECT 'yellow' AS service_type, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
           count(*) AS trips FROM yellow_trips GROUP BY ALL
    UNION ALL
    SELECT 'green', CAST(year(lpep_pickup_datetime) AS INTEGER), count(*) FROM green_trips GROUP BY ALL
    UNION ALL
    SELECT 'fhv', CAST(year(pickup_datetime) AS INTEGER), count(*) FROM fhv_trips GROUP BY ALL"""

FHV_BASE_MONTHLY_TRIPS = f"""
    SELECT upper(regexp_replace(dispatching_base_num, '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g'))
               AS base_num,
           {_MONTH} AS trip_month, count(*) AS trips,
           count(*) FILTER (WHERE sr_flag = 1) AS shared_trips,
           count(pu_location_id) AS located_trips
    FROM ({STG_FHV_TRIPS}) GROUP BY ALL"""


def _kpi(table: str, service: str, ts: str, money: bool) -> str:
    revenue = _exact_sum("total_amount") if money else "CAST(NULL AS DOUBLE)"
    distance = (f"{_exact_sum('trip_distance')} / count(trip_distance)" if money
                else "CAST(NULL AS DOUBLE)")
    return (f"SELECT CAST(date_trunc('month', {ts}) AS DATE) AS trip_month, "
            f"'{service}' AS service_type, count(*) AS trips, {revenue} AS revenue, "
            f"{distance} AS avg_trip_distance FROM {table} GROUP BY 1, 2")


SERVICE_MONTHLY_KPIS = " UNION ALL ".join([
    _kpi("yellow_trips", "yellow", "tpep_pickup_datetime", True),
    _kpi("green_trips", "green", "lpep_pickup_datetime", True),
    _kpi("fhv_trips", "fhv", "pickup_datetime", False)])


def _raw_checks(table: str, pickup: str) -> str:
    checks = [("VendorID", "not_null", "VendorID IS NULL"),
              (pickup, "not_null", f"{pickup} IS NULL"),
              ("PULocationID", "not_null", "PULocationID IS NULL"),
              ("DOLocationID", "not_null", "DOLocationID IS NULL"),
              ("trip_distance", "non_negative", "trip_distance < 0"),
              ("fare_amount", "non_negative", "fare_amount < 0"),
              ("total_amount", "non_negative", "total_amount < 0"),
              ("passenger_count", "positive", "passenger_count <= 0"),
              ("payment_type", "accepted_values", "payment_type NOT IN (0, 1, 2, 3, 4, 5, 6)")]
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{name}' AS check_name, "
        f"count(*) FILTER (WHERE {cond}) AS observed, CAST(0 AS BIGINT) AS expected, "
        f"count(*) FILTER (WHERE {cond}) = 0 AS passed FROM {table}"
        for col, name, cond in checks)


RAW_TRIP_CHECKS = (_raw_checks("yellow_trips", "tpep_pickup_datetime") + " UNION ALL "
                   + _raw_checks("green_trips", "lpep_pickup_datetime"))

LANDING_FILE_RECONCILIATION = """
    WITH landed AS (SELECT _source_url AS source_uri, count(*) AS n
                    FROM (SELECT _source_url FROM landing_trips UNION ALL SELECT _source_url FROM uploaded_trips)
                    GROUP BY 1),
    listed AS (SELECT * FROM trip_files
               QUALIFY row_number() OVER (PARTITION BY uri ORDER BY listed_at DESC, file_id DESC) = 1)
    SELECT coalesce(source_uri, uri) AS source_uri, coalesce(n, 0) AS rows_landed, file_id, http_status, parse_ok,
           byte_size, byte_size / nullif(coalesce(n, 0), 0) AS bytes_per_row,
           CASE WHEN file_id IS NULL THEN 'uncatalogued' WHEN n IS NULL THEN 'not_landed'
                WHEN http_status = 200 AND parse_ok THEN 'ok' ELSE 'landed_unfetched' END AS finding
    FROM landed FULL JOIN listed ON source_uri = uri"""
