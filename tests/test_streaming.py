"""Streaming jobs end in the same state as the batch results, however files arrive."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import matches_sql, rows_equal, spark_rows
from tripkit.streaming import jobs
from tripkit.streaming import jobs_sql as sql


@pytest.mark.parametrize("job,query", [
    (jobs.streaming_latest_trips, sql.STREAMING_LATEST_TRIPS),
    (jobs.streaming_daily_report, sql.STREAMING_DAILY_REPORT),
    (jobs.streaming_zone_revenue, sql.STREAMING_ZONE_REVENUE),
    (jobs.windowed_zone_demand, sql.WINDOWED_ZONE_DEMAND),
])
def test_matches_reference_sql(spark, sf001, job, query):
    matches_sql(job(spark, sf001), sf001, query)


def _split_landing(spark, root, folder, newest_first):
    """Write the landing rows as one file per extraction run, in a chosen order."""
    landing = spark.read.parquet(f"{root}/landing_trips.parquet")
    runs = sorted((r[0] for r in landing.select("extracted_at").distinct().collect()),
                  reverse=newest_first)
    for i, run in enumerate(runs):
        landing.where(F.col("extracted_at") == run).coalesce(1).write.parquet(
            f"{folder}/part{i:04d}")
    return len(runs)


def test_latest_independent_of_arrival_order(spark, sf001, scratch):
    expected = spark_rows(jobs.streaming_latest_trips(spark, sf001, f"{scratch}/one"))
    folder = f"{scratch}/landing"
    _split_landing(spark, sf001, folder, newest_first=True)
    stream_root = folder
    from tripkit.operators.sinks import ensure_partitioned
    table = ensure_partitioned(spark, f"{scratch}/ws/latest", jobs._latest_schema(spark), jobs.DAY)
    stream = spark.readStream.schema(spark.read.parquet(f"{sf001}/landing_trips.parquet").schema) \
        .option("maxFilesPerTrigger", 3).option("recursiveFileLookup", "true").parquet(stream_root)
    jobs.run_available(stream, lambda df, _: jobs.upsert_latest(spark, df, table),
                       f"{scratch}/ws/ckpt")
    got = spark_rows(spark.table(table).select(*jobs.daily.CONFORMED_COLUMNS))
    rows_equal(got, expected)


def _split_yellow(spark, root, folder):
    """Write the yellow rows as one file per pickup month, NULL pickups in their own file."""
    raw = spark.read.parquet(f"{root}/yellow_trips.parquet")
    month = F.coalesce(F.date_format("tpep_pickup_datetime", "yyyy-MM"), F.lit("none"))
    raw.withColumn("_m", month).repartition(1, "_m").write.partitionBy("_m").parquet(folder)


@pytest.mark.parametrize("job,query", [
    (jobs.streaming_zone_revenue, sql.STREAMING_ZONE_REVENUE),
    (jobs.windowed_zone_demand, sql.WINDOWED_ZONE_DEMAND),
])
def test_yellow_jobs_over_many_batches(spark, sf001, scratch, job, query):
    _split_yellow(spark, sf001, f"{scratch}/yellow")
    out = job(spark, sf001, f"{scratch}/ws", source=f"{scratch}/yellow", max_files_per_batch=4)
    matches_sql(out, sf001, query)


@pytest.mark.parametrize("job,query", [
    (jobs.streaming_latest_trips, sql.STREAMING_LATEST_TRIPS),
    (jobs.streaming_daily_report, sql.STREAMING_DAILY_REPORT),
])
def test_landing_jobs_over_many_batches(spark, sf001, scratch, job, query):
    _split_landing(spark, sf001, f"{scratch}/landing", newest_first=True)
    out = job(spark, sf001, f"{scratch}/ws", source=f"{scratch}/landing", max_files_per_batch=5)
    matches_sql(out, sf001, query)


def test_rerun_from_checkpoint_adds_nothing(spark, sf001, scratch):
    first = spark_rows(jobs.windowed_zone_demand(spark, sf001, scratch))
    again = spark_rows(jobs.windowed_zone_demand(spark, sf001, scratch))
    rows_equal(again, first)


def test_latest_survives_restart_between_arrivals(spark, sf001, scratch):
    landing = spark.read.parquet(f"{sf001}/landing_trips.parquet")
    runs = sorted(r[0] for r in landing.select("extracted_at").distinct().collect())
    half = len(runs) // 2
    for i, run in enumerate(runs[half:]):
        landing.where(F.col("extracted_at") == run).coalesce(1).write.parquet(
            f"{scratch}/landing/late{i:04d}")
    jobs.streaming_latest_trips(spark, sf001, f"{scratch}/ws", source=f"{scratch}/landing",
                                max_files_per_batch=3)
    for i, run in enumerate(runs[:half]):
        landing.where(F.col("extracted_at") == run).coalesce(1).write.parquet(
            f"{scratch}/landing/early{i:04d}")
    out = jobs.streaming_latest_trips(spark, sf001, f"{scratch}/ws", source=f"{scratch}/landing",
                                      max_files_per_batch=3)
    matches_sql(out, sf001, sql.STREAMING_LATEST_TRIPS)


def test_a_table_stored_as_a_folder_streams_like_a_single_file(spark, sf001, scratch):
    from tripkit.streaming import jobs
    spark.read.parquet(f"{sf001}/yellow_trips.parquet").repartition(3).write.parquet(f"{scratch}/yellow_trips.parquet")
    one, many = (sorted(map(tuple, jobs.windowed_zone_demand(spark, root).collect())) for root in (sf001, scratch))
    assert one == many and one
