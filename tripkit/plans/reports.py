"""Reports over the trip fact and the raw tables, plus validation and audit jobs.

Every report is one grouping: a partial aggregate on each task, one shuffle
on the report key, a final aggregate. A hot pickup zone (one zone can carry a
tenth or more of all trips) is combined map-side before the shuffle, so no
task receives its rows one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.columns import month_start, row_fingerprint
from tripkit.operators import quality
from tripkit.operators.sinks import materialize, replace_table
from tripkit.operators.transforms import bounded_broadcast, in_window
from tripkit.plans import daily
from tripkit.plans import star_schema as ss
from tripkit.schemas import DECLARED, MONEY, TRIP_KEY
from tripkit.session import run_dir
from tripkit.sources.manifest import usable_file
from tripkit.sources.tables import count_tables, read_table

SPAN_START, SPAN_END = "2022-01-01 00:00:00", "2024-01-01 00:00:00"


def _money_sum(c: str) -> Column:
    return F.sum(c).cast(MONEY)


def _mean_of_long(c: str) -> Column:
    """Mean of an integer column as a double, from its exact integer sum."""
    return F.sum(c).cast("double") / F.count(c)


# ------------------------------------------------------------------ fact roll-ups

def borough_revenue_by_month(fact_with_borough: DataFrame) -> DataFrame:
    return (fact_with_borough
            .groupBy(month_start("pickup_datetime").alias("revenue_month"), "service_type",
                     "borough")
            .agg(_money_sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("trips")))


def borough_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue and trips per service and pickup borough."""
    return borough_revenue_by_month(ss.fact_from_root(spark, root, {"borough": "borough"}))


def zone_pair_flows(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(month_start("pickup_datetime").alias("revenue_month"),
                         "pu_location_id", "do_location_id")
            .agg(F.count(F.lit(1)).alias("trips"), _money_sum("total_amount").alias("revenue"),
                 _mean_of_long("trip_duration").alias("avg_duration_seconds")))


def zone_pair_monthly_flows(spark: SparkSession, root: str) -> DataFrame:
    """Origin-destination matrix per month: trips, revenue and mean duration."""
    return zone_pair_flows(ss.fact_from_root(spark, root))


def demand_profile(trips: DataFrame, start=SPAN_START, end=SPAN_END) -> DataFrame:
    span = in_window(trips, "pickup_datetime", start, end)
    return (span.groupBy("service_type",
                         (F.weekday("pickup_datetime") + 1).cast("int").alias("weekday"),
                         F.hour("pickup_datetime").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 daily.exact_avg("trip_distance").alias("avg_trip_distance")))


def hourly_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean distance per service, weekday (1 = Monday) and pickup hour."""
    return demand_profile(ss.unioned_from_root(spark, root))


def zone_trips_by_day(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "service_type",
                         "pu_location_id")
            .agg(F.count(F.lit(1)).alias("trips"), _money_sum("total_amount").alias("revenue")))


def daily_zone_trips(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips and revenue per service and pickup zone."""
    return zone_trips_by_day(ss.fact_from_root(spark, root))


def vendor_summary(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(month_start("pickup_datetime").alias("revenue_month"), "service_type",
                         "vendor_id", "vendor_name")
            .agg(F.count(F.lit(1)).alias("trips"), _money_sum("total_amount").alias("revenue"),
                 _mean_of_long("trip_duration").alias("avg_duration_seconds"),
                 F.count_if(F.col("trip_duration") < 0).alias("negative_duration_trips")))


def vendor_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per month, service and vendor: trips, revenue, mean and negative durations."""
    return vendor_summary(ss.fact_from_root(spark, root))


# ------------------------------------------------------------------ raw validation

RULES = ["null_vendor", "null_pickup", "dropoff_before_pickup", "outside_span", "unknown_zone",
         "negative_total", "rejected_payment"]


def _with_zone_flags(raw: DataFrame, zones: DataFrame) -> DataFrame:
    ids = bounded_broadcast(zones.select(F.col("LocationID").alias("_zone_id")).distinct())
    flagged = (raw
               .join(ids.withColumnRenamed("_zone_id", "_pu_known"),
                     F.col("PULocationID") == F.col("_pu_known"), "left")
               .join(ids.withColumnRenamed("_zone_id", "_do_known"),
                     F.col("DOLocationID") == F.col("_do_known"), "left"))
    return flagged


def rule_conditions(pickup: str, dropoff: str) -> dict[str, Column]:
    """Each rule as a condition that is true when a row breaks it (never NULL)."""
    start = F.lit(SPAN_START).cast("timestamp_ntz")
    end = F.lit(SPAN_END).cast("timestamp_ntz")
    p, d = F.col(pickup), F.col(dropoff)
    return {
        "null_vendor": F.col("VendorID").isNull(),
        "null_pickup": p.isNull(),
        "dropoff_before_pickup": F.coalesce(d < p, F.lit(False)),
        "outside_span": F.coalesce(~((p >= start) & (p < end)), F.lit(False)),
        "unknown_zone": F.col("_pu_known").isNull() | F.col("_do_known").isNull(),
        "negative_total": F.coalesce(F.col("total_amount") < 0, F.lit(False)),
        "rejected_payment": F.coalesce(~F.col("payment_type").isin(1, 2, 3, 4, 5), F.lit(False)),
    }


def validation_counts(raw: DataFrame, zones: DataFrame, service: str, pickup: str,
                      dropoff: str) -> DataFrame:
    """Failing rows per rule, zeros included, from one scan of the raw table.

    Rows are grouped by their 128-bit fingerprint (equal rows break the same
    rules), so one partial aggregation yields both the rule counts and the
    copies beyond the first of every repeated row; the shuffle carries a digest
    and a few counts per distinct row instead of whole rows.
    """
    conds = rule_conditions(pickup, dropoff)
    flagged = _with_zone_flags(raw, zones).select(
        row_fingerprint(*raw.columns).alias("_fp"), *[conds[r].alias(r) for r in RULES])
    per_row = flagged.groupBy("_fp").agg(F.count(F.lit(1)).alias("_n"),
                                         *[F.count_if(r).alias(r) for r in RULES])
    totals = per_row.agg(*[F.coalesce(F.sum(r), F.lit(0)).alias(r) for r in RULES],
                         F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_row"))
    entries = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("failing_rows"))
               for r in RULES + ["repeated_row"]]
    return totals.select(F.lit(service).alias("service_type"), F.inline(F.array(*entries)))


def trip_validation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per service and rule, how many raw rows break the rule."""
    zones = read_table(spark, root, "taxi_zones")
    return validation_counts(
        read_table(spark, root, "yellow_trips"), zones, "yellow", "tpep_pickup_datetime",
        "tpep_dropoff_datetime").unionByName(validation_counts(
            read_table(spark, root, "green_trips"), zones, "green", "lpep_pickup_datetime",
            "lpep_dropoff_datetime"))


def with_reasons(raw: DataFrame, zones: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Raw rows plus ``reasons``: the sorted names of the rules each row breaks."""
    conds = rule_conditions(pickup, dropoff)
    flagged = _with_zone_flags(raw, zones)
    reasons = F.filter(F.array(*[F.when(conds[r], F.lit(r)) for r in sorted(RULES)]),
                       lambda x: x.isNotNull())
    return flagged.select(*raw.columns, reasons.alias("reasons"))


def quarantine_bad_trips(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Split raw yellow trips into a clean table and a quarantine table with reasons.

    The split is computed once and materialized, then both tables are written
    from it, so every input row lands in exactly one of them.
    """
    workspace = workspace or run_dir(spark, "quarantine_bad_trips")
    raw = read_table(spark, root, "yellow_trips")
    tagged = materialize(spark, with_reasons(raw, read_table(spark, root, "taxi_zones"),
                                             "tpep_pickup_datetime", "tpep_dropoff_datetime"))
    replace_table(tagged.where(F.size("reasons") == 0).drop("reasons"), f"{workspace}/clean_trips")
    replace_table(tagged.where(F.size("reasons") > 0), f"{workspace}/quarantined_trips")
    return spark.read.parquet(f"{workspace}/quarantined_trips")


# ------------------------------------------------------------------ landing audits

def run_summary(conformed: DataFrame, keys=TRIP_KEY) -> DataFrame:
    """Per delivered file and run: rows, NULL pickups, late and out-of-month rows,
    and rows superseded by a later delivery of the same trip key."""
    newest = conformed.groupBy(*keys).agg(F.max("extracted_at").alias("_newest"))
    cond = None
    for k in keys:
        c = conformed[k].eqNullSafe(newest[k])
        cond = c if cond is None else cond & c
    with_newest = conformed.join(newest, cond, "left").select(conformed["*"], newest["_newest"])
    month_text = F.regexp_extract("_source_url", r"tripdata_(\d{4}-\d{2})", 1)
    file_month = F.to_date(F.concat(month_text, F.lit("-01")))
    p = F.col("pickup_datetime")
    fm = F.col("file_month").cast("timestamp_ntz")
    next_month = F.add_months(F.col("file_month"), 1).cast("timestamp_ntz")
    return (with_newest.withColumn("file_month", F.when(month_text != "", file_month))
            .groupBy("taxi_type", "_source_url", "extracted_at", "file_month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(p.isNull()).alias("null_pickup_rows"),
                 F.count_if(p < fm).alias("late_rows"),
                 F.count_if((p < fm) | (p >= next_month)).alias("out_of_month_rows"),
                 F.count_if(F.col("extracted_at") < F.col("_newest")).alias("superseded_rows")))


def landing_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return run_summary(daily.conform_landing_types(spark, root))


def repeated_trip_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every trip key held by two or more landed rows, with copies and deliveries.

    Two groupings instead of a distinct aggregate: first per key and delivery
    (partial aggregates collapse copies on each task), then per key, so no
    row is duplicated to evaluate the distinct count.
    """
    conformed = daily.conform_landing_types(spark, root)
    per_delivery = conformed.groupBy(*TRIP_KEY, "extracted_at").agg(
        F.count(F.lit(1)).alias("_n"))
    return (per_delivery.groupBy(*TRIP_KEY)
            .agg(F.sum("_n").cast("bigint").alias("copies"),
                 F.count(F.lit(1)).alias("deliveries"))
            .where(F.col("copies") > 1))


def approx_distinct_trips(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trip keys per service and pickup month (HyperLogLog++).

    The sketch merges map-side, so memory per group is fixed however many
    deliveries a month holds. ``rsd`` is the target relative standard
    deviation. Each key part is paired with a NULL flag before hashing, so
    NULL parts stay distinct from values and from NULLs in other parts.
    """
    conformed = daily.conform_landing_types(spark, root).where(F.col("pickup_datetime").isNotNull())
    key = F.struct(*[F.struct(F.col(k).isNull().alias("n"), F.col(k).alias("v")).alias(k)
                     for k in TRIP_KEY])
    return (conformed.groupBy("taxi_type", month_start("pickup_datetime").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct(key, rsd).alias("distinct_trips")))


# ------------------------------------------------------------------ raw panels

def stray_years(yellow: DataFrame, green: DataFrame, fhv: DataFrame) -> DataFrame:
    parts = [(yellow, "yellow", "tpep_pickup_datetime"), (green, "green", "lpep_pickup_datetime"),
             (fhv, "fhv", "pickup_datetime")]
    out = None
    for df, service, ts in parts:
        part = (df.groupBy(F.year(ts).cast("int").alias("pickup_year"))
                .agg(F.count(F.lit(1)).alias("trips"))
                .select(F.lit(service).alias("service_type"), "pickup_year", "trips"))
        out = part if out is None else out.unionByName(part)
    return out


def stray_pickup_years(spark: SparkSession, root: str) -> DataFrame:
    """Rows per service and pickup year over all three raw sources."""
    return stray_years(read_table(spark, root, "yellow_trips"),
                       read_table(spark, root, "green_trips"),
                       read_table(spark, root, "fhv_trips"))


_SPACE = r"^[ \t\n\r\f]+|[ \t\n\r\f]+$"


def base_trips_by_month(staged_fhv: DataFrame) -> DataFrame:
    base = F.upper(F.regexp_replace("dispatching_base_num", _SPACE, ""))
    return (staged_fhv.groupBy(base.alias("base_num"),
                               month_start("pickup_datetime").alias("trip_month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("sr_flag") == 1).alias("shared_trips"),
                 F.count("pu_location_id").alias("located_trips")))


def fhv_base_monthly_trips(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips per dispatching base (trimmed, upper case) and month."""
    return base_trips_by_month(ss.stage_fhv(read_table(spark, root, "fhv_trips")))


def service_kpis(yellow: DataFrame, green: DataFrame, fhv: DataFrame) -> DataFrame:
    parts = [(yellow, "yellow", "tpep_pickup_datetime", True),
             (green, "green", "lpep_pickup_datetime", True),
             (fhv, "fhv", "pickup_datetime", False)]
    out = None
    for df, service, ts, has_money in parts:
        revenue = daily.exact_sum("total_amount") if has_money else F.lit(None).cast("double")
        distance = daily.exact_avg("trip_distance") if has_money else F.lit(None).cast("double")
        part = (df.groupBy(month_start(ts).alias("trip_month"))
                .agg(F.count(F.lit(1)).alias("trips"), revenue.alias("revenue"),
                     distance.alias("avg_trip_distance"))
                .select("trip_month", F.lit(service).alias("service_type"), "trips", "revenue",
                        "avg_trip_distance"))
        out = part if out is None else out.unionByName(part)
    return out


def service_monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips, revenue and mean distance for yellow, green and for-hire trips."""
    return service_kpis(read_table(spark, root, "yellow_trips"),
                        read_table(spark, root, "green_trips"),
                        read_table(spark, root, "fhv_trips"))


# ------------------------------------------------------------------ table summary

def type_name(dtype) -> str:
    """Type spelling used by the table summary: ``timestamp`` means without time zone."""
    name = dtype.simpleString()
    return {"timestamp_ntz": "timestamp", "timestamp": "timestamp with time zone"}.get(name, name)


SUMMARY_TABLES = ("yellow_trips", "green_trips", "fhv_trips", "taxi_zones", "payment_types",
                  "landing_trips", "trip_files", "csv_lines")


def table_summary(spark: SparkSession, root: str, tables: Sequence[str] = SUMMARY_TABLES) -> DataFrame:
    """Row count of each table and, per column, declared against stored type.

    Counts and column lists come from the footers of the files.
    """
    meta = []
    for name in tables:
        df = read_table(spark, root, name, declared=False)
        declared = {f.name: type_name(f.dataType) for f in DECLARED[name].fields}
        for pos, field in enumerate(df.schema.fields, start=1):
            meta.append((name, pos, field.name, declared.get(field.name), type_name(field.dataType)))
    columns = spark.createDataFrame(
        meta, "table_name string, column_position int, column_name string, "
              "declared_type string, actual_type string")
    return (columns.join(count_tables(spark, root, tables), "table_name")
            .select("table_name", "column_position", "column_name", "row_count", "declared_type",
                    "actual_type",
                    F.coalesce(F.col("declared_type") == F.col("actual_type"), F.lit(False))
                    .alias("type_matches")))


# ------------------------------------------------------------------ star-schema checks

def payment_code_checks(yellow_staged: DataFrame, green_staged: DataFrame) -> DataFrame:
    check = [quality.accepted_values("payment_type", [1, 2, 3, 4, 5])]
    return quality.union_checks([quality.run_checks(yellow_staged, "stg_yellow_trips", check),
                                 quality.run_checks(green_staged, "stg_green_trips", check)])


def accepted_payment_codes_check(spark: SparkSession, root: str) -> DataFrame:
    """Staged payment codes must be 1 to 5; violations counted per staging table."""
    return payment_code_checks(ss.stage_yellow(read_table(spark, root, "yellow_trips")),
                               ss.stage_green(read_table(spark, root, "green_trips")))


def raw_checks(raw: DataFrame, table_name: str, pickup: str) -> DataFrame:
    """Column checks of one raw trip table, all in one aggregation pass."""
    return quality.run_checks(raw, table_name, [
        quality.not_null("VendorID"), quality.not_null(pickup), quality.not_null("PULocationID"),
        quality.not_null("DOLocationID"), quality.non_negative("trip_distance"),
        quality.non_negative("fare_amount"), quality.non_negative("total_amount"),
        quality.positive("passenger_count"),
        quality.accepted_values("payment_type", [0, 1, 2, 3, 4, 5, 6])])


def raw_trip_checks(spark: SparkSession, root: str) -> DataFrame:
    """One pass of column checks over raw yellow and green trips."""
    return quality.union_checks([
        raw_checks(read_table(spark, root, "yellow_trips"), "yellow_trips", "tpep_pickup_datetime"),
        raw_checks(read_table(spark, root, "green_trips"), "green_trips", "lpep_pickup_datetime")])


def landing_file_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Compare the rows landed per source file with the file catalogue.

    One row per address that rows landed from or that the catalogue lists. Of
    several catalogue entries for one address the latest listing counts.
    ``finding`` is ``uncatalogued``, ``not_landed``, ``landed_unfetched`` (rows
    landed though the catalogue says the file was not fetched and parsed) or ``ok``.
    """
    landed = (read_table(spark, root, "landing_trips").select("_source_url")
              .unionByName(read_table(spark, root, "uploaded_trips").select("_source_url"))
              .groupBy(F.col("_source_url").alias("source_uri")).agg(F.count(F.lit(1)).alias("n")))
    entry = F.max(F.struct("listed_at", "file_id", "http_status", "parse_ok", "byte_size")).alias("entry")
    listed = read_table(spark, root, "trip_files").groupBy(F.col("uri").alias("source_uri")).agg(entry)
    both = landed.join(listed, "source_uri", "full").select(
        "source_uri", F.coalesce("n", F.lit(0)).alias("rows_landed"), "entry.file_id", "entry.http_status",
        "entry.parse_ok", "entry.byte_size")
    return both.select(
        "*", F.try_divide(F.col("byte_size").cast("double"), F.col("rows_landed")).alias("bytes_per_row"),
        F.when(F.col("file_id").isNull(), "uncatalogued").when(F.col("rows_landed") == 0, "not_landed")
        .when(~usable_file(), "landed_unfetched").otherwise("ok").alias("finding"))
