"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs."""

from tripkit.plans.daily_sql import LATEST_TRIP_DELIVERIES, _exact_sum
from tripkit.plans.star_schema_sql import MONTHLY_ZONE_REVENUE

STREAMING_LATEST_TRIPS = LATEST_TRIP_DELIVERIES

STREAMING_DAILY_REPORT = f"""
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
    FROM ({LATEST_TRIP_DELIVERIES}) s
    LEFT JOIN payment_types p ON s.payment_type = p.payment_type_id
    WHERE s.pickup_datetime IS NOT NULL
    GROUP BY 1, 2, 3"""

STREAMING_ZONE_REVENUE = f"SELECT * FROM ({MONTHLY_ZONE_REVENUE}) WHERE service_type = 'yellow'"

WINDOWED_ZONE_DEMAND = """
    SELECT time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) AS window_start,
           time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) + INTERVAL 15 MINUTE AS window_end,
           PULocationID, count(*) AS trips
    FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL"""

COMPACT_STREAM_TABLES = f"""
    SELECT 'zone_revenue' AS table_name, CAST(revenue_month AS TIMESTAMP) AS period_start, pu_location_id,
           total_monthly_trips AS trips, revenue_monthly_total_amount AS revenue
    FROM ({STREAMING_ZONE_REVENUE})
    UNION ALL
    SELECT 'zone_demand', window_start, PULocationID, trips, NULL FROM ({WINDOWED_ZONE_DEMAND})"""
