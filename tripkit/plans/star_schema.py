"""Star schema: raw yellow and green trips plus the zone lookup to typed staging,
a tagged union, zone and vendor dimensions, the trip fact and monthly revenue
per pickup zone.

One lazy plan per report: scan -> filter and cast -> union -> broadcast zone
joins -> partial aggregate -> shuffle on the report key -> final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.columns import money, month_start, seconds_between, vendor_name
from tripkit.operators import quality
from tripkit.operators.sinks import create_view, replace_table
from tripkit.operators.transforms import (
    join_dimension,
    join_roles,
    require_not_null,
    union_tagged,
)
from tripkit.schemas import MONEY
from tripkit.session import run_dir
from tripkit.sources.tables import read_table

# Output columns of yellow and green staging, in order.
STAGING_COLUMNS = [
    "vendor_id", "rate_code_id", "pu_location_id", "do_location_id", "pickup_datetime",
    "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type",
]

_SHARED_MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount"]


def _stage(raw: DataFrame, pickup: str, dropoff: str, trip_type, ehail_fee) -> DataFrame:
    cols = {
        "vendor_id": F.col("VendorID").cast("bigint"),
        "rate_code_id": F.col("RatecodeID").cast("bigint"),
        "pu_location_id": F.col("PULocationID").cast("bigint"),
        "do_location_id": F.col("DOLocationID").cast("bigint"),
        "pickup_datetime": F.col(pickup).cast("timestamp_ntz"),
        "dropoff_datetime": F.col(dropoff).cast("timestamp_ntz"),
        "store_and_fwd_flag": F.col("store_and_fwd_flag").cast("string"),
        "passenger_count": F.col("passenger_count").cast("bigint"),
        "trip_distance": F.col("trip_distance").cast("double"),
        "trip_type": trip_type.cast("bigint"),
        **{c: money(c) for c in _SHARED_MONEY},
        "ehail_fee": money(ehail_fee),
        "improvement_surcharge": money("improvement_surcharge"),
        "total_amount": money("total_amount"),
        "payment_type": F.col("payment_type").cast("bigint"),
    }
    return require_not_null(raw, "VendorID").select(
        *[cols[name].alias(name) for name in STAGING_COLUMNS])


def stage_yellow(raw: DataFrame) -> DataFrame:
    """Typed yellow staging: NULL vendors dropped, trip type 1, no e-hail fee."""
    return _stage(raw, "tpep_pickup_datetime", "tpep_dropoff_datetime",
                  F.lit(1), F.lit(None))


def stage_green(raw: DataFrame) -> DataFrame:
    """Typed green staging, bound by column name, with real trip type and e-hail fee."""
    return _stage(raw, "lpep_pickup_datetime", "lpep_dropoff_datetime",
                  F.col("trip_type"), F.col("ehail_fee"))


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Typed for-hire staging: seven renamed columns, nothing filtered.

    Column names resolve without regard to case, as Spark does by default.
    """
    return raw.select(
        F.col("dispatching_base_num").cast("string").alias("dispatching_base_num"),
        F.col("pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("dropoff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("pulocationid").cast("bigint").alias("pu_location_id"),
        F.col("dolocationid").cast("bigint").alias("do_location_id"),
        F.col("sr_flag").cast("bigint").alias("sr_flag"),
        F.col("affiliated_base_number").cast("string").alias("affiliated_base_number"),
    )


def union_trips(yellow_staged: DataFrame, green_staged: DataFrame) -> DataFrame:
    """Bag union of both staging results, tagged with lower-case ``service_type``."""
    return union_tagged({"yellow": yellow_staged, "green": green_staged}, "service_type")


def zone_dimension(zones: DataFrame) -> DataFrame:
    """Zone lookup in snake case with a 64-bit ID; texts copied exactly."""
    return zones.select(
        F.col("LocationID").cast("bigint").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone").alias("service_zone"),
    )


def vendor_dimension(trips: DataFrame) -> DataFrame:
    """One row per vendor ID seen in the trips, with its name."""
    ids = trips.select("vendor_id").where(F.col("vendor_id").isNotNull()).distinct()
    return ids.select("vendor_id", vendor_name("vendor_id").alias("vendor_name"))


FACT_COLUMNS = [
    "vendor_id", "vendor_name", "service_type", "rate_code_id", "pu_location_id", "pickup_zone",
    "do_location_id", "dropoff_zone", "pickup_datetime", "dropoff_datetime",
    "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge",
    "total_amount", "payment_type", "trip_duration",
]


def trip_fact(trips: DataFrame, zones_dim: DataFrame, vendors_dim: DataFrame | None = None,
              extra_zone_columns: dict[str, str] | None = None) -> DataFrame:
    """Trips whose pickup and dropoff zones are both known, with names and duration.

    The zone dimension joins twice (pickup and dropoff roles), broadcast after
    a size check, so the fact is never shuffled for it. The vendor name is
    computed inline from the ID by default, which equals joining the vendor
    dimension (that dimension is derived from the same trips) without a second
    scan of the trips; pass ``vendors_dim`` to join a stored dimension instead.
    ``extra_zone_columns`` maps further pickup-zone columns to output names.
    """
    extra = extra_zone_columns or {}
    joined = join_roles(trips, zones_dim, "location_id", {
        "pu_location_id": ("pu", {"zone": "pickup_zone", **extra}),
        "do_location_id": ("do", {"zone": "dropoff_zone"}),
    })
    if vendors_dim is not None:
        joined = join_dimension(joined, vendors_dim, "vendor_id")
    else:
        joined = joined.withColumn("vendor_name", vendor_name("vendor_id"))
    joined = joined.withColumn("trip_duration",
                               seconds_between("pickup_datetime", "dropoff_datetime"))
    return joined.select(*FACT_COLUMNS, *extra.values())


def zone_revenue_by_month(fact: DataFrame) -> DataFrame:
    """Revenue and trips per pickup month, service and pickup zone."""
    return (fact
            .groupBy(month_start("pickup_datetime").alias("revenue_month"),
                     "service_type", "pu_location_id", "pickup_zone")
            .agg(F.sum("total_amount").cast(MONEY).alias("revenue_monthly_total_amount"),
                 F.count(F.lit(1)).alias("total_monthly_trips")))


# ---------------------------------------------------------------- jobs over a table root

def unioned_from_root(spark: SparkSession, root: str) -> DataFrame:
    """Staged yellow and green trips of the tables under ``root``, tagged by service."""
    return union_trips(stage_yellow(read_table(spark, root, "yellow_trips")),
                       stage_green(read_table(spark, root, "green_trips")))


def fact_from_root(spark: SparkSession, root: str, extra_zone_columns=None) -> DataFrame:
    """The trip fact over the tables under ``root``."""
    return trip_fact(unioned_from_root(spark, root), zone_dimension(read_table(spark, root, "taxi_zones")),
                     extra_zone_columns=extra_zone_columns)


def _stored(spark: SparkSession, df: DataFrame, target: str | None, job: str) -> DataFrame:
    target = target or f"{run_dir(spark, job)}/{job}"
    replace_table(df, target)
    return spark.read.parquet(target)


def stg_yellow_trips(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Yellow staging written as a table (replaced on each run) and read back."""
    return _stored(spark, stage_yellow(read_table(spark, root, "yellow_trips")), target,
                   "stg_yellow_trips")


def stg_green_trips(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Green staging written as a table (replaced on each run) and read back."""
    return _stored(spark, stage_green(read_table(spark, root, "green_trips")), target,
                   "stg_green_trips")


def stg_fhv_trips(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """For-hire staging written as a table (replaced on each run) and read back."""
    return _stored(spark, stage_fhv(read_table(spark, root, "fhv_trips")), target,
                   "stg_fhv_trips")


def trips_unioned(spark: SparkSession, root: str) -> DataFrame:
    """All staged yellow and green trips, tagged with their service."""
    return unioned_from_root(spark, root)


def dim_zones(spark: SparkSession, root: str) -> DataFrame:
    return zone_dimension(read_table(spark, root, "taxi_zones"))


def dim_vendors(spark: SparkSession, root: str) -> DataFrame:
    return vendor_dimension(unioned_from_root(spark, root))


def fct_trips(spark: SparkSession, root: str) -> DataFrame:
    return fact_from_root(spark, root)


def monthly_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Flagship report: revenue and trip count per pickup month, service and zone."""
    return zone_revenue_by_month(fact_from_root(spark, root))


REPORT_VIEW = "monthly_revenue_per_location"

# The reporting view as Spark SQL text over the source files. A view stored as
# text is parsed and resolved again on every read, so it lists the files
# anew and always reflects the current inputs; a view built from a DataFrame
# would keep the file listing of the moment it was defined. It computes the
# same rows as ``zone_revenue_by_month(trip_fact(...))``.
_STAGED_SQL = """
    SELECT pickup_datetime, CAST(PULocationID AS BIGINT) AS pu_location_id,
           CAST(DOLocationID AS BIGINT) AS do_location_id,
           try_cast(total_amount AS DECIMAL(38,9)) AS total_amount, '{service}' AS service_type
    FROM (SELECT {prefix}_pickup_datetime AS pickup_datetime, PULocationID, DOLocationID,
                 total_amount, VendorID FROM parquet.`{path}`)
    WHERE VendorID IS NOT NULL"""

REPORT_VIEW_SQL = """
    SELECT trunc(to_date(t.pickup_datetime), 'MM') AS revenue_month, t.service_type,
           t.pu_location_id, pz.Zone AS pickup_zone,
           CAST(sum(t.total_amount) AS DECIMAL(38,9)) AS revenue_monthly_total_amount,
           count(1) AS total_monthly_trips
    FROM ({yellow} UNION ALL {green}) t
    JOIN parquet.`{zones}` pz ON t.pu_location_id = pz.LocationID
    JOIN parquet.`{zones}` dz ON t.do_location_id = dz.LocationID
    GROUP BY 1, 2, 3, 4"""


def define_report_view(spark: SparkSession, yellow_path: str, green_path: str,
                       zones_path: str, name: str = REPORT_VIEW) -> DataFrame:
    """Create (or replace) the reporting view over raw trip and zone files."""
    sql = REPORT_VIEW_SQL.format(
        yellow=_STAGED_SQL.format(service="yellow", prefix="tpep", path=yellow_path),
        green=_STAGED_SQL.format(service="green", prefix="lpep", path=green_path),
        zones=zones_path)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")
    return spark.table(name)


def monthly_revenue_per_location(spark: SparkSession, root: str) -> DataFrame:
    """The monthly zone revenue under its reporting name, as a view: no rows stored.

    Every read recomputes the report from the files as they are then.
    """
    base = root.rstrip("/")
    return define_report_view(spark, f"{base}/yellow_trips.parquet",
                              f"{base}/green_trips.parquet", f"{base}/taxi_zones.parquet")


def star_schema_build(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """The whole star-schema job over the raw tables under ``root``; see :func:`build_star_schema`."""
    return build_star_schema(spark, read_table(spark, root, "yellow_trips"), read_table(spark, root, "green_trips"),
                             read_table(spark, root, "taxi_zones"), workspace or run_dir(spark, "star_schema_build"))


def build_star_schema(spark: SparkSession, yellow_raw: DataFrame, green_raw: DataFrame, zones: DataFrame,
                      workspace: str) -> DataFrame:
    """Build every table of the star schema under ``workspace``, a full refresh on every run.

    Writes the yellow and green staging tables and both dimensions, defines
    the unioned trips and the trip fact as views over the stored staging,
    records the accepted payment-code test for both staging tables, exposes
    the report over that fact under its reporting name and returns it.
    """
    paths = {name: f"{workspace}/{name}" for name in
             ("stg_yellow_trips", "stg_green_trips", "dim_zones", "dim_vendors", "test_results")}
    replace_table(stage_yellow(yellow_raw), paths["stg_yellow_trips"])
    replace_table(stage_green(green_raw), paths["stg_green_trips"])
    yellow = spark.read.parquet(paths["stg_yellow_trips"])
    green = spark.read.parquet(paths["stg_green_trips"])
    unioned = union_trips(yellow, green)
    unioned.createOrReplaceTempView("trips_unioned")
    replace_table(zone_dimension(zones), paths["dim_zones"])
    replace_table(vendor_dimension(unioned), paths["dim_vendors"])
    fact = trip_fact(unioned, spark.read.parquet(paths["dim_zones"]),
                     spark.read.parquet(paths["dim_vendors"]))
    fact.createOrReplaceTempView("fct_trips")
    check = [quality.accepted_values("payment_type", [1, 2, 3, 4, 5])]
    replace_table(quality.union_checks([quality.run_checks(yellow, "stg_yellow_trips", check),
                                        quality.run_checks(green, "stg_green_trips", check)]),
                  paths["test_results"])
    return create_view(zone_revenue_by_month(fact), REPORT_VIEW)
