"""Reports over the fact, raw validation, landing audits and table summary."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import matches_sql
from tripkit.plans import daily, reports
from tripkit.plans import reports_sql as sql
from tripkit.plans import star_schema_sql
from tripkit.schemas import TRIP_KEY
from tripkit.sources import tables

CASES = [
    (reports.borough_monthly_revenue, sql.BOROUGH_MONTHLY_REVENUE),
    (reports.zone_pair_monthly_flows, sql.ZONE_PAIR_MONTHLY_FLOWS),
    (reports.hourly_demand_profile, sql.HOURLY_DEMAND_PROFILE),
    (reports.daily_zone_trips, sql.DAILY_ZONE_TRIPS),
    (reports.vendor_monthly_summary, sql.VENDOR_MONTHLY_SUMMARY),
    (reports.trip_validation_counts, sql.TRIP_VALIDATION_COUNTS),
    (reports.quarantine_bad_trips, sql.QUARANTINE_BAD_TRIPS),
    (reports.landing_run_summary, sql.LANDING_RUN_SUMMARY),
    (reports.repeated_trip_keys, sql.REPEATED_TRIP_KEYS),
    (reports.stray_pickup_years, sql.STRAY_PICKUP_YEARS),
    (reports.fhv_base_monthly_trips, sql.FHV_BASE_MONTHLY_TRIPS),
    (reports.service_monthly_kpis, sql.SERVICE_MONTHLY_KPIS),
    (reports.accepted_payment_codes_check, star_schema_sql.ACCEPTED_PAYMENT_CODES),
    (reports.raw_trip_checks, sql.RAW_TRIP_CHECKS),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, query):
    matches_sql(job(spark, sf001), sf001, query)


@pytest.mark.parametrize("job,query", CASES[5:9], ids=[c[0].__name__ for c in CASES[5:9]])
def test_odd_tables(spark, odd, job, query):
    matches_sql(job(spark, odd), odd, query)


def test_quarantine_and_clean_partition_the_input(spark, sf001, scratch):
    quarantined = reports.quarantine_bad_trips(spark, sf001, workspace=scratch).count()
    clean = spark.read.parquet(f"{scratch}/clean_trips").count()
    assert quarantined + clean == spark.read.parquet(f"{sf001}/yellow_trips.parquet").count()


def test_approx_distinct_within_five_percent(spark, sf01):
    approx = {(r.taxi_type, r.pickup_month): (r.rows, r.distinct_trips)
              for r in reports.approx_distinct_trips(spark, sf01).collect()}
    conformed = daily.conform_landing_types(spark, sf01).where(F.col("pickup_datetime").isNotNull())
    exact = (conformed.withColumn("pickup_month", F.trunc(F.to_date("pickup_datetime"), "month"))
             .groupBy("taxi_type", "pickup_month")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.count(F.lit(1)).alias("_n")))
    distinct = (conformed.withColumn("pickup_month", F.trunc(F.to_date("pickup_datetime"), "month"))
                .select("taxi_type", "pickup_month", *TRIP_KEY).distinct()
                .groupBy("taxi_type", "pickup_month").count())
    exact_rows = {(r.taxi_type, r.pickup_month): r.rows for r in exact.collect()}
    assert set(approx) == set(exact_rows)
    for r in distinct.collect():
        key = (r.taxi_type, r.pickup_month)
        assert approx[key][0] == exact_rows[key]
        assert abs(approx[key][1] - r["count"]) <= 0.05 * r["count"]


def test_table_summary(spark, sf001):
    rows = reports.table_summary(spark, sf001).collect()
    assert len({r.table_name for r in rows}) == 8
    assert all(r.type_matches for r in rows)
    yellow = [r for r in rows if r.table_name == "yellow_trips"]
    assert sorted(r.column_position for r in yellow) == list(range(1, 19))
    assert {r.row_count for r in yellow} == {2299}
    assert {r.actual_type for r in yellow if r.column_name == "tpep_pickup_datetime"} == {"timestamp"}


def test_row_counts_come_from_footers(spark, odd):
    names = ["yellow_trips", "green_trips", "taxi_zones"]
    counts = {r.table_name: r.row_count for r in tables.count_tables(spark, odd, names).collect()}
    assert counts == {name: tables.read_table(spark, odd, name).select("*").toArrow().num_rows for name in names}
    with tables.session_conf(spark, tables._FOOTERS):
        plan = spark.read.parquet(f"{odd}/yellow_trips.parquet").agg(F.count("*"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedAggregation: [COUNT(*)]" in plan


def test_reports_keep_python_out_of_the_plan(spark, sf001):
    for job, _ in CASES:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan, job.__name__
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_kpi_revenue_is_partition_independent(spark, sf001):
    one = reports.service_monthly_kpis(spark, sf001).orderBy("trip_month", "service_type").collect()
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        other = reports.service_monthly_kpis(spark, sf001).orderBy("trip_month", "service_type").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    for a, b in zip(one, other):
        assert a.revenue == b.revenue or (a.revenue is None and b.revenue is None) or (
            math.isnan(a.revenue) and math.isnan(b.revenue))
