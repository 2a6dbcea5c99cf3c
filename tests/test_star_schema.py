"""Star schema: staging, union, dimensions, fact and monthly zone revenue."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import matches_sql
from tripkit.plans import star_schema as ss
from tripkit.plans import star_schema_sql as sql
from tripkit.schemas import GREEN_RAW, TAXI_ZONES, YELLOW_RAW


@pytest.mark.parametrize("name,job,query", [
    ("stg_yellow", ss.stg_yellow_trips, sql.STG_YELLOW_TRIPS),
    ("stg_green", ss.stg_green_trips, sql.STG_GREEN_TRIPS),
    ("stg_fhv", ss.stg_fhv_trips, sql.STG_FHV_TRIPS),
    ("unioned", ss.trips_unioned, sql.TRIPS_UNIONED),
    ("dim_zones", ss.dim_zones, sql.DIM_ZONES),
    ("dim_vendors", ss.dim_vendors, sql.DIM_VENDORS),
    ("fct", ss.fct_trips, sql.FCT_TRIPS),
    ("monthly", ss.monthly_zone_revenue, sql.MONTHLY_ZONE_REVENUE),
    ("view", ss.monthly_revenue_per_location, sql.MONTHLY_ZONE_REVENUE),
])
def test_matches_reference_sql(spark, sf001, name, job, query):
    matches_sql(job(spark, sf001), sf001, query)


def test_odd_tables(spark, odd):
    matches_sql(ss.fct_trips(spark, odd), odd, sql.FCT_TRIPS)
    matches_sql(ss.monthly_zone_revenue(spark, odd), odd, sql.MONTHLY_ZONE_REVENUE)


def _ts(s):
    return dt.datetime.fromisoformat(s)


def _yellow(rows):
    full = []
    for vendor, pickup, dropoff, pu, do, payment, total in rows:
        r = dict.fromkeys(YELLOW_RAW.fieldNames())
        r.update(VendorID=vendor, tpep_pickup_datetime=_ts(pickup), tpep_dropoff_datetime=_ts(dropoff),
                 PULocationID=pu, DOLocationID=do, payment_type=payment, total_amount=total)
        full.append(tuple(r.values()))
    return full


def test_hand_worked_rows(spark):
    yellow = spark.createDataFrame(_yellow([
        (1, "2019-01-15 08:00:00", "2019-01-15 08:10:00", 1, 2, 1, 12.30),
        (2, "2019-01-31 23:50:00", "2019-02-01 00:05:00", 1, 3, 2, 40.00),
        (None, "2019-01-10 09:00:00", "2019-01-10 09:05:00", 1, 2, 1, 9.00),
        (4, "2019-02-28 12:00:00", "2019-02-28 11:59:30", 9, 1, 0, -5.50),
        (1, "2019-02-03 10:00:00", "2019-02-03 10:20:00", 1, 999, 1, 20.00),
        (1, "2019-02-04 10:00:00", "2019-02-04 10:20:00", None, 1, None, 7.00),
        (2, "2019-01-20 06:00:00", "2019-01-20 06:01:00", 2, 1, 1, None),
        (2, "2019-01-21 06:00:00", "2019-01-21 06:02:00", 3, 1, 1, 8.00),
    ]), YELLOW_RAW)
    g = dict.fromkeys(GREEN_RAW.fieldNames())
    g.update(VendorID=2, lpep_pickup_datetime=_ts("2019-01-05 07:00:00"),
             lpep_dropoff_datetime=_ts("2019-01-05 07:30:00"), PULocationID=1, DOLocationID=2,
             payment_type=1, total_amount=15.25, trip_type=1)
    green = spark.createDataFrame([tuple(g.values())] * 2, GREEN_RAW)
    zones = spark.createDataFrame([(1, "B", "Harbor", "S"), (2, "B", "Hill", "S"),
                                   (3, "B", "Hill", "S"), (9, None, "NA", None)], TAXI_ZONES)
    unioned = ss.union_trips(ss.stage_yellow(yellow), ss.stage_green(green))
    assert unioned.count() == 9
    assert sorted(r[0] for r in ss.vendor_dimension(unioned).collect()) == [1, 2, 4]
    fact = ss.trip_fact(unioned, ss.zone_dimension(zones))
    assert sorted(r[0] for r in fact.select("trip_duration").collect()) == [-30, 60, 120, 600, 900, 1800, 1800]
    got = {tuple(r) for r in ss.zone_revenue_by_month(fact).collect()}
    d = dt.date
    assert got == {
        (d(2019, 1, 1), "green", 1, "Harbor", Decimal("30.500000000"), 2),
        (d(2019, 1, 1), "yellow", 1, "Harbor", Decimal("52.300000000"), 2),
        (d(2019, 1, 1), "yellow", 2, "Hill", None, 1),
        (d(2019, 1, 1), "yellow", 3, "Hill", Decimal("8.000000000"), 1),
        (d(2019, 2, 1), "yellow", 9, "NA", Decimal("-5.500000000"), 1),
    }


def test_fact_plan_broadcasts_zones_and_stays_in_jvm(spark, sf001):
    plan = ss.monthly_zone_revenue(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_staging_rerun_replaces(spark, sf001, scratch):
    target = f"{scratch}/stg"
    first = ss.stg_yellow_trips(spark, sf001, target).count()
    second = ss.stg_yellow_trips(spark, sf001, target).count()
    assert first == second == spark.read.parquet(f"{sf001}/yellow_trips.parquet").where(
        F.col("VendorID").isNotNull()).count()


def test_reporting_view_reflects_new_inputs(spark, sf001, sf01, scratch):
    for t in ["yellow_trips", "green_trips", "taxi_zones"]:
        spark.read.parquet(f"{sf001}/{t}.parquet").write.parquet(f"{scratch}/{t}.parquet")
    view = ss.monthly_revenue_per_location(spark, scratch)
    matches_sql(view, sf001, sql.MONTHLY_ZONE_REVENUE)
    spark.read.parquet(f"{sf01}/yellow_trips.parquet").write.mode("overwrite").parquet(
        f"{scratch}/yellow_trips.parquet")
    trips = spark.table(ss.REPORT_VIEW).agg(F.sum("total_monthly_trips")).first()[0]
    expected = ss.zone_revenue_by_month(ss.trip_fact(
        ss.union_trips(ss.stage_yellow(spark.read.parquet(f"{sf01}/yellow_trips.parquet")),
                       ss.stage_green(spark.read.parquet(f"{sf001}/green_trips.parquet"))),
        ss.zone_dimension(spark.read.parquet(f"{sf001}/taxi_zones.parquet")))).agg(
        F.sum("total_monthly_trips")).first()[0]
    assert trips == expected
