"""Streaming jobs: newest delivery per trip, daily report, monthly zone revenue,
fifteen-minute zone demand and incremental file ingest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.operators.sinks import (
    clear_partitions,
    ensure_partitioned,
    existing_partitions,
    insert_partitions,
    materialize,
    replace_partitions,
    table_name_for,
)
from tripkit.operators.transforms import union_tagged
from tripkit.plans import daily
from tripkit.plans import star_schema as ss
from tripkit.schemas import LANDING, MONEY, YELLOW_RAW
from tripkit.session import run_dir
from tripkit.sources.streams import file_stream, run_available, table_stream
from tripkit.sources.tables import read_table

DAY = "pickup_date"


# ------------------------------------------------------------ newest delivery per trip

def _latest_schema(spark: SparkSession) -> T.StructType:
    empty = daily.conform_landing(spark.createDataFrame([], LANDING))
    return empty.withColumn(DAY, F.to_date("pickup_datetime")).schema


def upsert_latest(spark: SparkSession, batch: DataFrame, table: str) -> list:
    """Merge a batch of landing rows into the newest-delivery table.

    Only the pickup days the batch touches are read and rewritten. A stored
    delivery newer than an arriving one survives, whatever the arrival order.
    Returns the distinct pickup days of the batch.
    """
    incoming = daily.latest_deliveries(daily.conform_landing(batch)).withColumn(
        DAY, F.to_date("pickup_datetime"))
    incoming = materialize(spark, incoming)
    days = [r[0] for r in incoming.select(DAY).distinct().collect()]
    stored_days = existing_partitions(spark, table, DAY) & set(days)
    if not stored_days:
        insert_partitions(spark, incoming, table, DAY, overwrite=True)
        return days
    stored = spark.table(table)
    hit = F.col(DAY).isin([d for d in stored_days if d is not None])
    if None in stored_days:
        hit = hit | F.col(DAY).isNull()
    replace_partitions(spark, daily.latest_deliveries(stored.where(hit).unionByName(incoming)), table, DAY)
    return days


def streaming_latest_trips(spark: SparkSession, root: str, workspace: str | None = None,
                           source: str | None = None,
                           max_files_per_batch: int | None = None) -> DataFrame:
    """Keep the newest delivery per trip key current as landing files arrive."""
    workspace = workspace or run_dir(spark, "streaming_latest_trips")
    table = ensure_partitioned(spark, f"{workspace}/latest_trips", _latest_schema(spark), DAY)
    run_available(table_stream(spark, root, "landing_trips", LANDING, source, max_files_per_batch),
                  lambda df, _: upsert_latest(spark, df, table), f"{workspace}/checkpoint")
    return spark.table(table).select(*daily.CONFORMED_COLUMNS)


# ------------------------------------------------------------ daily report from the stream

def streaming_daily_report(spark: SparkSession, root: str, workspace: str | None = None,
                           source: str | None = None,
                           max_files_per_batch: int | None = None) -> DataFrame:
    """Daily report over the newest deliveries, for every pickup day.

    Each batch updates the newest-delivery table, then recomputes the report
    rows of just the pickup days it touched, so re-deliveries and late trips
    correct days already reported.
    """
    workspace = workspace or run_dir(spark, "streaming_daily_report")
    payments = read_table(spark, root, "payment_types")
    latest = ensure_partitioned(spark, f"{workspace}/latest_trips", _latest_schema(spark), DAY)
    report_schema = daily.daily_report(
        spark.createDataFrame([], _latest_schema(spark)), payments).schema
    report = ensure_partitioned(spark, f"{workspace}/daily_trips_report",
                                T.StructType([f for f in report_schema.fields if f.name != "trip_date"]
                                             + [report_schema["trip_date"]]), "trip_date")

    def handle(batch: DataFrame, _: int) -> None:
        days = [d for d in upsert_latest(spark, batch, latest) if d is not None]
        if not days:
            return
        fresh = spark.table(latest).where(F.col(DAY).isin(days))
        rows = daily.daily_report(fresh, payments)
        insert_partitions(spark, materialize(spark, rows), report, "trip_date", overwrite=True)

    run_available(table_stream(spark, root, "landing_trips", LANDING, source, max_files_per_batch),
                  handle, f"{workspace}/checkpoint")
    return spark.table(report).select(*daily.REPORT_COLUMNS)


# ------------------------------------------------------------ additive partials per batch

def _store_partials(spark: SparkSession, partial: DataFrame, table: str, batch_id: int) -> None:
    """Store one batch's partial aggregates under its batch id (replays overwrite)."""
    insert_partitions(spark, partial.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                      table, "batch_id", overwrite=True)


def _partial_table(spark: SparkSession, location: str, partial_schema: T.StructType) -> str:
    schema = T.StructType(partial_schema.fields + [T.StructField("batch_id", T.LongType())])
    return ensure_partitioned(spark, location, schema, "batch_id")


def current_partials(spark: SparkSession, table: str) -> DataFrame:
    """The partial aggregates that count, each batch once.

    A negative batch id ``~n`` marks a partition that holds everything up to
    batch ``n``. The one reaching furthest counts, with the batches after it.
    """
    folded = min((int(b) for b in existing_partitions(spark, table, "batch_id")), default=0)
    rows = spark.table(table)
    return rows.where((F.col("batch_id") == folded) | (F.col("batch_id") > ~folded)) if folded < 0 else rows


def compact_partials(spark: SparkSession, table: str, total: Callable[[DataFrame], DataFrame]) -> None:
    """Fold all stored batches of a partials table into one partition.

    ``total`` sums partials per group. The folded partition appears whole or not
    at all and from then on hides what it holds, so a stop at any point, or a
    batch replayed later, neither loses nor repeats a batch. Run it between
    batches; later ones add to the table as before.
    """
    ids = {int(b) for b in existing_partitions(spark, table, "batch_id")}
    if not ids:
        return
    last = max(*ids, ~min(ids))
    if ids != {~last}:
        folded = materialize(spark, total(current_partials(spark, table)))
        _store_partials(spark, folded, table, ~last)
        clear_partitions(spark, table, "batch_id", [str(b) for b in sorted(ids - {~last})])


def total_revenue(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("revenue_month", "service_type", "pu_location_id", "pickup_zone")
            .agg(F.sum("revenue_monthly_total_amount").cast(MONEY).alias("revenue_monthly_total_amount"),
                 F.sum("total_monthly_trips").cast("bigint").alias("total_monthly_trips")))


def total_demand(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("window_start", "window_end", "PULocationID")
            .agg(F.sum("trips").cast("bigint").alias("trips")))


def compact_stream_tables(spark: SparkSession, revenue_workspace: str, demand_workspace: str) -> DataFrame:
    """Compact the stored tables of both jobs below and return their contents, one row per group."""
    revenue, demand = (table_name_for(f"{w}/partials") for w in (revenue_workspace, demand_workspace))
    compact_partials(spark, revenue, total_revenue)
    compact_partials(spark, demand, total_demand)
    return (total_revenue(current_partials(spark, revenue)).select(
        F.lit("zone_revenue").alias("table_name"), F.col("revenue_month").cast("timestamp_ntz").alias("period_start"),
        "pu_location_id", F.col("total_monthly_trips").alias("trips"),
        F.col("revenue_monthly_total_amount").alias("revenue"))
        .unionByName(total_demand(current_partials(spark, demand)).select(
            F.lit("zone_demand").alias("table_name"), F.col("window_start").alias("period_start"),
            F.col("PULocationID").alias("pu_location_id"), "trips", F.lit(None).cast(MONEY).alias("revenue"))))


def streaming_zone_revenue(spark: SparkSession, root: str, workspace: str | None = None,
                           source: str | None = None,
                           max_files_per_batch: int | None = None) -> DataFrame:
    """Monthly zone revenue for yellow trips, kept current as raw files arrive.

    Each batch is staged, joined to the static zone table and aggregated; the
    partial sums are stored per batch and the result sums them. No streaming
    state grows with the number of months, and late stray months are simply
    more groups.
    """
    workspace = workspace or run_dir(spark, "streaming_zone_revenue")
    zones = ss.zone_dimension(read_table(spark, root, "taxi_zones"))

    def partials(raw: DataFrame) -> DataFrame:
        fact = ss.trip_fact(union_tagged({"yellow": ss.stage_yellow(raw)}, "service_type"), zones)
        return ss.zone_revenue_by_month(fact)

    table = _partial_table(spark, f"{workspace}/partials",
                           partials(spark.createDataFrame([], YELLOW_RAW)).schema)
    run_available(table_stream(spark, root, "yellow_trips", YELLOW_RAW, source, max_files_per_batch),
                  lambda df, bid: _store_partials(spark, partials(df), table, bid),
                  f"{workspace}/checkpoint")
    return total_revenue(current_partials(spark, table))


def windowed_zone_demand(spark: SparkSession, root: str, workspace: str | None = None,
                         source: str | None = None, max_files_per_batch: int | None = None,
                         minutes: int = 15) -> DataFrame:
    """Pickups per zone in tumbling windows of pickup time, aligned to the hour.

    Nothing is dropped for arriving late: per-batch counts are stored and
    summed, instead of holding every window open in streaming state.
    """
    workspace = workspace or run_dir(spark, "windowed_zone_demand")

    def partials(raw: DataFrame) -> DataFrame:
        w = F.window("tpep_pickup_datetime", f"{minutes} minutes")
        return (raw.where(F.col("tpep_pickup_datetime").isNotNull())
                .groupBy(w.start.alias("window_start"), w.end.alias("window_end"), "PULocationID")
                .agg(F.count(F.lit(1)).alias("trips")))

    table = _partial_table(spark, f"{workspace}/partials",
                           partials(spark.createDataFrame([], YELLOW_RAW)).schema)
    run_available(table_stream(spark, root, "yellow_trips", YELLOW_RAW, source, max_files_per_batch),
                  lambda df, bid: _store_partials(spark, partials(df), table, bid),
                  f"{workspace}/checkpoint")
    return total_demand(current_partials(spark, table))


# ------------------------------------------------------------ incremental file ingest

def ingest_new_files(spark: SparkSession, folder: str, schema: T.StructType, target: str,
                     checkpoint: str, max_files: int | None = None) -> None:
    """Append the rows of files that arrived in ``folder`` since the last run.

    The file sink and the checkpoint together record which files were
    written, so a restart after a stop neither loses nor repeats a file.
    """
    stream = file_stream(spark, folder, schema, max_files=max_files).withColumn(
        "source_file", F.col("_metadata.file_name"))
    (stream.writeStream.format("parquet").option("path", target)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
     .awaitTermination())
