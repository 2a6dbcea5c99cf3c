"""Loading jobs: month windows, restartable backfill, raw layout, JDBC, CSV text, mirrors."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import matches_sql, rows_equal, spark_rows
from tripkit.plans import loading
from tripkit.plans import loading_sql as sql


@pytest.mark.parametrize("job,query", [
    (loading.load_month_window, sql.LOAD_MONTH_WINDOW),
    (loading.bulk_monthly_backfill, sql.BULK_MONTHLY_BACKFILL),
    (loading.land_raw_by_month, sql.LAND_RAW_BY_MONTH),
    (loading.export_trips_jdbc, sql.EXPORT_TRIPS_JDBC),
    (loading.parse_trip_csv, sql.PARSE_TRIP_CSV),
    (loading.first_available_files, sql.FIRST_AVAILABLE_FILES),
])
def test_matches_reference_sql(spark, sf001, job, query):
    matches_sql(job(spark, sf001), sf001, query)


def test_parse_odd_tables(spark, odd):
    matches_sql(loading.parse_trip_csv(spark, odd), odd, sql.PARSE_TRIP_CSV)


def test_month_window_edges_and_second_load(spark, scratch):
    from tripkit.schemas import YELLOW_RAW
    r = dict.fromkeys(YELLOW_RAW.fieldNames())
    rows = []
    for ts in [dt.datetime(2020, 2, 29, 23, 59, 59), dt.datetime(2020, 3, 1), dt.datetime(2088, 2, 3)]:
        r = dict(r, tpep_pickup_datetime=ts)
        rows.append(tuple(r.values()))
    raw = spark.createDataFrame(rows, YELLOW_RAW)
    table = loading.ensure_day_table(spark, raw, "tpep_pickup_datetime", f"{scratch}/y")
    start, end = loading.month_bounds("2020-02")
    from tripkit.operators.sinks import load_window
    load_window(spark, raw, table, "tpep_pickup_datetime", start, end)
    assert [r[0] for r in spark.table(table).select("tpep_pickup_datetime").collect()] == [
        dt.datetime(2020, 2, 29, 23, 59, 59)]
    load_window(spark, raw, table, "tpep_pickup_datetime", start, end)
    assert spark.table(table).count() == 2


def test_backfill_rerun_of_a_month_converges(spark, sf001, scratch):
    first = spark_rows(loading.bulk_monthly_backfill(spark, sf001, workspace=scratch))
    raw = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    loading.backfill_service(spark, raw, "tpep_pickup_datetime", f"{scratch}/yellow_trips", ["2022-05"])
    again = spark_rows(loading.bulk_monthly_backfill(spark, sf001, workspace=scratch))
    rows_equal(again, first)


def test_land_raw_rewrites_only_its_month(spark, sf001, scratch):
    loc = f"{scratch}/raw"
    before = {(r.taxi_type, r.year, r.month): r.row_count
              for r in loading.land_raw_by_month(spark, sf001, location=loc).collect()}
    one = spark.read.parquet(loc).where((F.col("taxi_type") == "yellow") & (F.col("year") == 2022)
                                        & (F.col("month") == 3)).limit(5)
    from tripkit.operators.sinks import land_raw
    land_raw(one.select(*[c for c in one.columns]), loc, ["taxi_type", "year", "month"])
    after = spark.read.parquet(loc).groupBy("taxi_type", "year", "month").count().collect()
    got = {(r.taxi_type, r.year, r.month): r["count"] for r in after}
    assert got[("yellow", 2022, 3)] == 5
    assert {k: v for k, v in got.items() if k != ("yellow", 2022, 3)} == {
        k: v for k, v in before.items() if k != ("yellow", 2022, 3)}


def test_jdbc_rerun_keeps_one_copy(spark, sf001):
    url = "jdbc:derby:memory:tripkit_rerun;create=true"
    loading.export_trips_jdbc(spark, sf001, url=url, batch_size=500)
    back = loading.export_trips_jdbc(spark, sf001, url=url, batch_size=500)
    assert back.count() == spark.read.parquet(f"{sf001}/yellow_trips.parquet").count()


def test_ingest_files_aligns_drifting_schemas(spark, scratch):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq
    os.makedirs(f"{scratch}/m1")
    os.makedirs(f"{scratch}/m2")
    pq.write_table(pa.table({"VendorID": [1], "tpep_pickup_datetime": [dt.datetime(2022, 1, 1, 10)],
                             "passenger_count": [1]}),
                   f"{scratch}/m1/yellow_tripdata_2022-01.parquet")
    with open(f"{scratch}/m2/yellow_tripdata_2022-02.csv", "w") as fh:
        fh.write("VendorID,tpep_pickup_datetime,passenger_count,extra_col\n"
                 "2,2022-02-01 10:00:00,1.0,x\n")
    plan = spark.createDataFrame(
        [(f"{scratch}/m1/yellow_tripdata_2022-01.parquet", "parquet", "yellow", "loaded", "t0"),
         (f"{scratch}/m2/yellow_tripdata_2022-02.csv", "csv", "yellow", "loaded", "t0"),
         (None, None, "yellow", "missing", "t0")],
        "uri string, file_format string, taxi_type string, status string, extracted_at string")
    added = loading.ingest_files(spark, plan, f"{scratch}/landing")
    landed = spark.read.parquet(f"{scratch}/landing")
    assert added == 2 and landed.count() == 2
    assert {"vendor_id", "passenger_count", "extra_col", "_source_url", "taxi_type"} <= set(landed.columns)
    assert dict(landed.dtypes)["passenger_count"] == "double"
    assert dict(landed.dtypes)["tpep_pickup_datetime"] == "string"


def test_csv_files_bind_by_their_own_header_and_paths_may_hold_blanks(spark, scratch):
    from tripkit.plans import loading
    from tripkit.sources.files import read_csv
    folder = f"{scratch}/with blank"
    spark.createDataFrame([(1, "x")], "a int, b string").coalesce(1).write.option("header", True).csv(f"{folder}/one")
    spark.createDataFrame([("y", 2)], "b string, a int").coalesce(1).write.option("header", True).csv(f"{folder}/two")
    assert sorted((r.a, r.b) for r in read_csv(spark, f"{folder}/*/*.csv").collect()) == [(1, "x"), (2, "y")]
    files = [r[0] for r in spark.read.text(f"{folder}/*/*.csv").select("_metadata.file_path").distinct().collect()]
    plan = [(f, f.replace("%20", " "), "csv", service, "now", "loaded") for f, service in zip(files, ("yellow", "green"))]
    loading.ingest_files(spark, spark.createDataFrame(
        plan, "uri string, read_from string, file_format string, taxi_type string, extracted_at string, status string"),
        f"{scratch}/landed")
    assert sorted((r.a, r.b) for r in spark.read.parquet(f"{scratch}/landed").collect()) == [(1, "x"), (2, "y")]


def test_broken_parquet_files_cost_no_further_jobs(spark, sf001, scratch):
    # Files damaged on purpose: cut off, overwritten in the middle, and one without rows.
    rows = spark.read.parquet(f"{sf001}/yellow_trips.parquet").limit(20).toArrow()
    jobs = []
    for broken in ({0}, {0, 2, 4, 6, 8, 10}):
        files, name = [], len(broken)
        for i in range(12):
            path = f"{scratch}/{name}_{i}.parquet"
            pq.write_table(rows.slice(0, 0) if i == 11 else rows, path)
            with open(path, "r+b") as file:
                if i in broken - {0}:
                    file.truncate(500)
                elif i in broken:
                    file.seek(4)
                    file.write(b"\xff" * 400)
            files.append((i, "yellow", "2022-01", i, 1, "parquet", f"u{i}", 200, 1, path))
        catalogue = spark.createDataFrame(files, "file_id long, taxi_type string, period string, chunk int, mirror_rank int, "
                                                 "file_format string, uri string, http_status int, attempts int, read_from string")
        spark.sparkContext.setJobGroup(f"broken {name}", "")
        log = loading.land_files_with_retries(spark, catalogue, f"{scratch}/landing_{name}")
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"broken {name}")))
        assert {r.file_id: (r.outcome, r.rows_landed) for r in log.collect()} == {
            i: ("unreadable", 0) if i in broken else ("landed", 0 if i == 11 else 20) for i in range(12)}
        assert spark.read.parquet(f"{scratch}/landing_{name}").count() == 20 * (11 - name)
    assert abs(jobs[0] - jobs[1]) <= 2, jobs
