"""Jobs over listed source files: daily report, database load, manifest, reconciliation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import matches_sql, rows_equal, spark_rows
from tripkit.plans import loading, loading_sql, reports, reports_sql
from tripkit.plans.daily import REPORT_COLUMNS


@pytest.mark.parametrize("job,query", [
    (loading.fetch_manifest, loading_sql.FETCH_MANIFEST),
    (reports.landing_file_reconciliation, reports_sql.LANDING_FILE_RECONCILIATION),
])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tables, job, query):
    root = request.getfixturevalue(tables)
    matches_sql(job(spark, root), root, query)


HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,PULocationID,DOLocationID,"
          "payment_type,trip_distance,fare_amount,tip_amount,total_amount")
TRIP = "1,2022-05-0{day} 10:00:00,2022-05-0{day} 10:10:00,1.0,7,8,{pay},2.5,10.0,1.0,11.0"


def _catalogue(spark, root, files, lines):
    """Made-up files: (id, chunk, rank, usable) and (id, line number, text)."""
    spark.createDataFrame(
        [(i, "yellow", "2022-05", chunk, rank, "csv", f"u{i}", 200 if good else 404, 1, 10, good, dt.datetime(2024, 1, 1))
         for i, chunk, rank, good in files],
        "file_id long, taxi_type string, period string, chunk int, mirror_rank int, file_format string, uri string, "
        "http_status int, attempts int, byte_size long, parse_ok boolean, listed_at timestamp_ntz",
    ).write.parquet(f"{root}/trip_files.parquet")
    spark.createDataFrame(lines, "file_id long, line_number long, line string").write.parquet(
        f"{root}/trip_file_lines.parquet")
    spark.createDataFrame([(1, "credit_card"), (2, "cash")], "payment_type_id int, payment_type_name string"
                          ).write.parquet(f"{root}/payment_types.parquet")


def test_daily_report_from_files(spark, scratch):
    backwards = ",".join(reversed(HEADER.split(",")))
    _catalogue(spark, scratch, [(1, 1, 1, False), (2, 1, 2, True), (3, 2, 1, True), (4, 3, 1, True)], [
        (1, 1, HEADER), (1, 2, TRIP.format(day=9, pay=1)),
        (2, 1, HEADER), (2, 2, TRIP.format(day=1, pay=1)), (2, 3, TRIP.format(day=1, pay=1)), (2, 4, "1,2022"),
        (3, 1, backwards), (3, 2, ",".join(reversed(TRIP.format(day=2, pay=2).split(",")))), (3, 3, ""),
        (4, 2, TRIP.format(day=3, pay=1))])
    first = spark_rows(loading.files_to_daily_report(spark, scratch, workspace=f"{scratch}/ws"))
    one = lambda day, name: (dt.date(2022, 5, day), "yellow", name, 1, 1, 2.5, 10.0, 1.0, 11.0, 10.0, 2.5, 1.0)
    rows_equal(first, [one(1, "credit_card"), one(2, "cash")])
    bad = spark.read.parquet(f"{scratch}/ws/lines").where("outcome = 'quarantine'")
    assert sorted(tuple(r) for r in bad.select("file_id", "line_number").collect()) == [(2, 4), (4, 2)]
    again = loading.files_to_daily_report(spark, scratch, workspace=f"{scratch}/ws")
    assert again.columns == REPORT_COLUMNS
    rows_equal(spark_rows(again), first)
    assert spark.read.parquet(f"{scratch}/ws/landing_trips").count() == 6


def test_database_load_turns_to_the_next_mirror(spark, scratch):
    _catalogue(spark, scratch, [(1, 1, 1, True), (2, 1, 2, False), (3, 1, 3, True), (4, 2, 1, True), (5, 3, 1, True)], [
        (1, 1, HEADER), (1, 2, TRIP.format(day=1, pay=1)), (1, 3, "1,2022"),
        (2, 1, HEADER), (2, 2, TRIP.format(day=1, pay=1)), (2, 3, TRIP.format(day=1, pay=1)),
        (3, 1, HEADER), (3, 2, TRIP.format(day=4, pay=1)), (5, 1, HEADER)])
    url = "jdbc:derby:memory:mirrors;create=true"
    for _ in range(2):  # a second run replaces the tables
        tried = loading.load_database_from_mirrors(spark, scratch, url)
        got = sorted((r.file_id, r.rows_loaded, r.status) for r in tried.collect())
        assert got == [(1, 0, "failed"), (2, 2, "ok"), (4, 0, "failed"), (5, 0, "ok")]
        assert tried.where(F.col("seconds") < 0).count() == 0
    stored = spark.read.jdbc(url, "yellow_trips")
    assert stored.count() == 2 and len(stored.columns) == 18
    assert spark.read.jdbc(url, "green_trips").count() == 0
