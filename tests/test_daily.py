"""Daily pipeline: conform, deduplicate, stage, report, check and window replacement."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import matches_sql, rows_equal, spark_rows
from tripkit.plans import daily
from tripkit.plans import daily_sql as sql
from tripkit.schemas import LANDING, PAYMENT_TYPES


@pytest.mark.parametrize("job,query", [
    (daily.conform_landing_types, sql.CONFORM_LANDING_TYPES),
    (daily.latest_trip_deliveries, sql.LATEST_TRIP_DELIVERIES),
    (daily.staged_trips, sql.STAGED_TRIPS),
    (daily.daily_trips_report, sql.DAILY_TRIPS_REPORT),
    (daily.staging_quality_checks, sql.STAGING_QUALITY_CHECKS),
    (daily.report_quality_checks, sql.REPORT_QUALITY_CHECKS),
    (daily.payment_lookup_checks, sql.PAYMENT_LOOKUP_CHECKS),
    (daily.dim_payment_types, sql.DIM_PAYMENT_TYPES),
    (daily.top_payment_types, sql.TOP_PAYMENT_TYPES),
])
def test_matches_reference_sql(spark, sf001, job, query):
    matches_sql(job(spark, sf001), sf001, query)


@pytest.mark.parametrize("job,query", [
    (daily.latest_trip_deliveries, sql.LATEST_TRIP_DELIVERIES),
    (daily.daily_trips_report, sql.DAILY_TRIPS_REPORT),
])
def test_odd_tables(spark, odd, job, query):
    matches_sql(job(spark, odd), odd, query)


def test_latest_is_idempotent(spark, sf001):
    once = daily.latest_trip_deliveries(spark, sf001)
    twice = daily.latest_deliveries(once)
    rows_equal(spark_rows(twice), spark_rows(once))


def _landing(rows):
    out = []
    for taxi, vendor, pickup, payment, passengers, distance, fare, tip, total, extracted in rows:
        r = dict.fromkeys(LANDING.fieldNames())
        prefix = "tpep" if taxi == "yellow" else "lpep"
        r.update(vendor_id=vendor, passenger_count=passengers, trip_distance=distance,
                 pu_location_id=1, do_location_id=2, payment_type=payment, fare_amount=fare,
                 tip_amount=tip, total_amount=total, extracted_at=extracted,
                 _source_url="made-up-file.parquet", taxi_type=taxi)
        r[f"{prefix}_pickup_datetime"] = pickup
        out.append(tuple(r.values()))
    return out


def test_hand_worked_report(spark):
    landing = spark.createDataFrame(_landing([
        ("yellow", 1, "2022-01-01 00:00:00", 1, 1.0, 2.0, 10.0, 2.0, 12.0, "2022-02-01T00:00:00"),
        ("yellow", 1, "2022-01-01 00:00:00", 1, 2.0, 2.0, 10.0, 2.0, 12.0, "2022-02-02T00:00:00"),
        ("yellow", None, "2022-01-01 09:00:00", 1, None, 4.0, 20.0, None, 20.0, "2022-02-01T00:00:00"),
        ("yellow", None, "2022-01-01 09:00:00", 1, None, 4.0, 20.0, None, 20.0, "2022-02-02T00:00:00"),
        ("green", 2, "2022-01-02 23:59:59", None, 1.0, 1.0, -3.0, 0.0, -3.0, "2022-02-01T00:00:00"),
        ("yellow", 2, "2022-01-03 00:00:00", 2, 1.0, 1.0, 5.0, 0.0, 5.0, "2022-02-01T00:00:00"),
        ("yellow", 2, None, 2, 1.0, 1.0, 5.0, 0.0, 5.0, "2022-02-01T00:00:00"),
    ]), LANDING)
    payments = spark.createDataFrame(
        [(0, "flex_fare"), (1, "credit_card"), (2, "cash"), (3, "no_charge"), (4, "dispute"),
         (5, "unknown"), (6, "voided_trip")], PAYMENT_TYPES)
    staged = daily.stage_window(landing, "2022-01-01 00:00:00", "2022-01-03 00:00:00")
    assert staged.count() == 3
    assert staged.where(F.col("vendor_id") == 1).first().passenger_count == 2
    checks = {r.check_name: r.observed for r in daily.staging_checks(staged).collect()}
    assert checks == {"not_null": 0, "non_negative_total_amount": 1}
    report = daily.daily_report(staged, payments)
    got = {tuple(r) for r in report.collect()}
    assert got == {
        (dt.date(2022, 1, 1), "yellow", "credit_card", 2, 2, 6.0, 30.0, 2.0, 12.0, 15.0, 3.0, 2.0),
        (dt.date(2022, 1, 2), "green", "unknown", 1, 1, 1.0, -3.0, 0.0, -3.0, -3.0, 1.0, 1.0),
    }
    failing = {r.column_name for r in daily.report_checks(report).collect() if not r.passed}
    assert failing == {"total_fare", "total_revenue", "avg_fare"}


def test_incremental_equals_one_run(spark, sf001, scratch):
    matches_sql(daily.staged_trips_incremental(spark, sf001, location=f"{scratch}/t"), sf001,
                sql.STAGED_TRIPS_INCREMENTAL)
    again = daily.staged_trips_incremental(spark, sf001, location=f"{scratch}/t")
    matches_sql(again, sf001, sql.STAGED_TRIPS_INCREMENTAL)


def test_backfill_replay_equals_one_run(spark, sf001, scratch):
    matches_sql(daily.monthly_backfill_replay(spark, sf001, location=f"{scratch}/r"), sf001,
                sql.MONTHLY_BACKFILL_REPLAY)


def test_daily_run_converges(spark, sf001, scratch):
    ws = f"{scratch}/ws"
    first = spark_rows(daily.daily_trips_run(spark, sf001, workspace=ws))
    daily.daily_trips_run(spark, sf001, "2022-03-01", "2022-03-15", workspace=ws)
    second = spark_rows(daily.daily_trips_run(spark, sf001, workspace=ws))
    rows_equal(second, first)
    matches_sql(daily.daily_trips_run(spark, sf001, workspace=ws), sf001, sql.DAILY_TRIPS_REPORT)


def test_window_plan_limits_before_shuffle(spark, sf001):
    plan = daily.latest_trip_deliveries(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_conform_odd_values(spark):
    # Made-up landing values for the test: other separators, bad text, halves, overflow.
    rows = _landing([
        ("yellow", 1, "2022-03-01T10:00:00", 1, 2.5, 1.0, 1.0, 0.0, 1.0, "2022-04-01T00:00:00"),
        ("yellow", 1, "not a time", 1, 3.5, 1.0, 1.0, 0.0, 1.0, "2022-04-01T00:00:00"),
        ("green", 3_000_000_000, "2022-03-02 10:00:00.5", 1, 1e12, float("nan"), 1.0, 0.0, 1.0,
         "2022-04-01T00:00:00"),
    ])
    got = daily.conform_landing(spark.createDataFrame(rows, LANDING)).collect()
    assert got[0].pickup_datetime == dt.datetime(2022, 3, 1, 10) and got[0].passenger_count == 2
    assert got[1].pickup_datetime is None and got[1].passenger_count == 4
    assert got[2].vendor_id is None and got[2].passenger_count is None
    assert got[2].pickup_datetime == dt.datetime(2022, 3, 2, 10, 0, 0, 500000)


def test_daily_run_reads_only_the_days_of_its_window(spark, sf001, scratch):
    daily.daily_trips_run(spark, sf001, workspace=scratch)
    typed = daily.landed_trips(spark, sf001, f"{scratch}/landing")
    scan = next(line for line in daily.stage_typed_window(typed)._jdf.queryExecution().executedPlan().toString().splitlines()
                if "FileScan" in line)
    assert "pickup_date#" in scan.split("PartitionFilters: [")[1].split("]")[0]
    read = typed.where("pickup_date >= DATE'2022-03-01' and pickup_date <= DATE'2022-04-01'").inputFiles()
    assert 0 < len(read) < len(typed.inputFiles()) / 5
    # The checks were counted while writing and equal those of the whole jobs.
    recorded = spark.table(daily.ensure_partitioned(spark, f"{scratch}/check_results", T.StructType(), "run_window"))
    expected = daily.staging_quality_checks(spark, sf001).union(daily.report_quality_checks(spark, sf001))
    rows_equal(spark_rows(recorded.drop("run_window")), spark_rows(expected))


def test_checks_of_an_empty_window(spark, sf001, scratch):
    assert daily.daily_trips_run(spark, sf001, "1999-01-01", "1999-01-02", scratch).count() == 0
    recorded = spark.table(daily.ensure_partitioned(spark, f"{scratch}/check_results", T.StructType(), "run_window"))
    assert {(r.observed, r.passed) for r in recorded.collect()} == {(0, True)}


def test_typed_landing_adds_only_new_files(spark, scratch):
    rows = _landing([("yellow", 1, f"2022-01-0{day} 10:00:00", 1, 1.0, 2.0, 10.0, 2.0, 12.0, "2022-02-01T00:00:00")
                     for day in (1, 2, 2)] + [("green", 1, None, 1, 1.0, 2.0, 10.0, 2.0, 12.0, "2022-02-01T00:00:00")])
    root = f"{scratch}/root"
    for run in (1, 2):
        spark.createDataFrame(rows, LANDING).write.mode("append").parquet(f"{root}/landing_trips.parquet")
        for _ in range(2):
            typed = daily.landed_trips(spark, root, f"{scratch}/store")
            assert typed.count() == 4 * run
    assert typed.where("pickup_date is null").count() == 2
    staged = daily.staged_trips(spark, root, "2022-01-02 00:00:00", "2022-01-03 00:00:00", store=f"{scratch}/store")
    plain = daily.staged_trips(spark, root, "2022-01-02 00:00:00", "2022-01-03 00:00:00")
    rows_equal(spark_rows(staged), spark_rows(plain))
