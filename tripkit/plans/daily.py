"""Daily pipeline: landed trips -> typed, deduplicated staging -> daily report,
with checks on both outputs.

The landing table is append-only and holds every delivery of every monthly
file, so a trip can arrive several times. Staging keeps the newest delivery
of each trip key. Jobs that run again and again keep a typed copy of the landing
table by pickup day: each run adds only the files that arrived since the last
one and reads only the days of its window. Reports sum doubles through exact decimals, so their values
do not depend on how rows were split into tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.columns import parse_timestamp, round_half_even_int, to_int
from tripkit.operators import quality
from tripkit.operators.sinks import (
    clear_partitions,
    ensure_partitioned,
    insert_partitions,
    materialize,
    replace_table,
    replace_window,
)
from tripkit.operators.transforms import in_window, keep_latest, lookup, top_k
from tripkit.schemas import LANDING, TRIP_KEY
from tripkit.session import run_dir
from tripkit.sources.streams import run_available, table_stream
from tripkit.sources.tables import read_table

DEFAULT_START = "2022-03-01 00:00:00"
DEFAULT_END = "2022-04-01 00:00:00"

MONEY_DOUBLES = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "improvement_surcharge", "total_amount", "congestion_surcharge"]

# Conformed landing columns, in order.
CONFORMED_COLUMNS = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
    "ratecode_id", "store_and_fwd_flag", "pu_location_id", "do_location_id", "payment_type",
    *MONEY_DOUBLES, "ehail_fee", "trip_type", "extracted_at", "_source_url", "taxi_type",
]

# Staging columns, in order: the conformed ones without e-hail fee and trip
# type, with the extraction time kept as its ISO text.
STAGED_COLUMNS = [c for c in CONFORMED_COLUMNS if c not in ("ehail_fee", "trip_type")]

# Columns that pick one survivor among deliveries tied on extraction time.
_TIEBREAK = ["_source_url", "taxi_type", "dropoff_datetime", "passenger_count", "trip_distance",
             "ratecode_id", "store_and_fwd_flag", "payment_type", "fare_amount", "extra",
             "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
             "congestion_surcharge", "ehail_fee", "trip_type"]


def _typed_landing(landing: DataFrame, extracted_at: Column) -> DataFrame:
    cols = {
        "vendor_id": to_int("vendor_id"),
        "pickup_datetime": F.coalesce(parse_timestamp("tpep_pickup_datetime"),
                                      parse_timestamp("lpep_pickup_datetime")),
        "dropoff_datetime": F.coalesce(parse_timestamp("tpep_dropoff_datetime"),
                                       parse_timestamp("lpep_dropoff_datetime")),
        "passenger_count": round_half_even_int("passenger_count"),
        "trip_distance": F.col("trip_distance").cast("double"),
        "ratecode_id": round_half_even_int("ratecode_id"),
        "store_and_fwd_flag": F.col("store_and_fwd_flag").cast("string"),
        "pu_location_id": to_int("pu_location_id"),
        "do_location_id": to_int("do_location_id"),
        "payment_type": to_int("payment_type"),
        **{c: F.col(c).cast("double") for c in MONEY_DOUBLES},
        "ehail_fee": F.col("ehail_fee").cast("double"),
        "trip_type": round_half_even_int("trip_type"),
        "extracted_at": extracted_at,
        "_source_url": F.col("_source_url"),
        "taxi_type": F.col("taxi_type"),
    }
    return landing.select(*[cols[c].alias(c) for c in CONFORMED_COLUMNS])


def conform_landing(landing: DataFrame) -> DataFrame:
    """Type every landing row: unified pickup and dropoff, whole-number counts
    rounded half to even, codes as int, extraction time as a timestamp."""
    return _typed_landing(landing, parse_timestamp("extracted_at"))


def latest_deliveries(conformed: DataFrame, keys: Sequence[str] = TRIP_KEY) -> DataFrame:
    """Newest delivery per trip key (NULL equal to NULL); exact copies collapse."""
    return keep_latest(conformed, keys, "extracted_at", tiebreak=_TIEBREAK)


def stage_window(landing: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                 keys: Sequence[str] = TRIP_KEY) -> DataFrame:
    """Staging for one pickup window: parse first, then keep start <= pickup < end,
    then the newest delivery per trip key. NULL vendors and negative totals stay."""
    typed = _typed_landing(landing, F.col("extracted_at"))
    windowed = in_window(typed, "pickup_datetime", start, end)
    return latest_deliveries(windowed, keys).select(*STAGED_COLUMNS)


def stage_typed_window(typed: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """:func:`stage_window` over the rows of :func:`typed_landing`; reads only the window's days."""
    windowed = in_window(typed, "pickup_datetime", start, end, STAGING_PARTITION)
    return latest_deliveries(windowed).select(*STAGED_COLUMNS)


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column, added exactly as decimal(38,9) and returned as a double."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.try_cast("decimal(38,9)")).cast("double")


def exact_avg(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return exact_sum(col) / F.count(col)


REPORT_COLUMNS = ["trip_date", "taxi_type", "payment_type_name", "trip_count",
                  "total_passengers", "total_distance", "total_fare", "total_tips",
                  "total_revenue", "avg_fare", "avg_trip_distance", "avg_passengers"]


def with_payment_name(trips: DataFrame, payment_types: DataFrame,
                      code_col: str = "payment_type") -> DataFrame:
    """Attach the payment name; NULL and unlisted codes get the name of code 5."""
    return lookup(trips, payment_types, code_col, "payment_type_id", "payment_type_name",
                  "payment_type_name", F.lit("unknown"))


def daily_report(staged: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Per pickup day, service and payment name: a count, five sums, three averages.

    ``total_revenue`` is fare plus tip over rows where both are present.
    """
    named = with_payment_name(staged, payment_types).withColumn(
        "trip_date", F.to_date("pickup_datetime"))
    return (named.groupBy("trip_date", "taxi_type", "payment_type_name")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.sum("passenger_count").cast("bigint").alias("total_passengers"),
                 exact_sum("trip_distance").alias("total_distance"),
                 exact_sum("fare_amount").alias("total_fare"),
                 exact_sum("tip_amount").alias("total_tips"),
                 exact_sum(F.col("fare_amount") + F.col("tip_amount")).alias("total_revenue"),
                 exact_avg("fare_amount").alias("avg_fare"),
                 exact_avg("trip_distance").alias("avg_trip_distance"),
                 (F.sum("passenger_count").cast("double") / F.count("passenger_count"))
                 .alias("avg_passengers"))
            .select(*REPORT_COLUMNS))


def _staging_rules() -> list[quality.Check]:
    return [quality.not_null("pickup_datetime"),
            quality.custom("non_negative_total_amount", F.count_if(F.col("total_amount") < 0))]


def staging_checks(staged: DataFrame, table_name: str = "staged_trips") -> DataFrame:
    return quality.run_checks(staged, table_name, _staging_rules())


REPORT_MEASURES = ["total_passengers", "total_distance", "total_fare", "total_tips",
                   "total_revenue", "avg_fare", "avg_trip_distance", "avg_passengers"]


def _report_rules() -> list[quality.Check]:
    return [quality.positive("trip_count"), *[quality.non_negative(m) for m in REPORT_MEASURES]]


def report_checks(report: DataFrame, table_name: str = "daily_trips_report") -> DataFrame:
    return quality.run_checks(report, table_name, _report_rules())


def payment_checks(payment_types: DataFrame, table_name: str = "payment_types") -> DataFrame:
    return quality.run_checks(payment_types, table_name, [
        quality.not_null("payment_type_id"), quality.unique("payment_type_id"),
        quality.not_null("payment_type_name")])


def payment_dimension(payment_types: DataFrame) -> DataFrame:
    return payment_types.select(F.col("payment_type_id").cast("int").alias("payment_type_id"),
                                F.col("payment_type_name").cast("string").alias("payment_type_name"))


# ---------------------------------------------------------------- jobs over a table root

def _staged(spark: SparkSession, root: str, start, end, store: str | None = None) -> DataFrame:
    """The window's staging, from the typed landing table in the folder ``store`` when given.

    Without one the whole landing text is parsed, which suits a job that runs once.
    """
    if store:
        return stage_typed_window(landed_trips(spark, root, store), start, end)
    return stage_window(read_table(spark, root, "landing_trips"), start, end)


def conform_landing_types(spark: SparkSession, root: str) -> DataFrame:
    return conform_landing(read_table(spark, root, "landing_trips"))


def latest_trip_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return latest_deliveries(conform_landing_types(spark, root))


def staged_trips(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END,
                 target: str | None = None, store: str | None = None) -> DataFrame:
    """Staging for the window, written as the staging table (fully replaced) and read back."""
    target = target or f"{run_dir(spark, 'staged_trips')}/staged_trips"
    replace_table(_staged(spark, root, start, end, store), target)
    return spark.read.parquet(target)


def daily_trips_report(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END,
                       target: str | None = None, store: str | None = None) -> DataFrame:
    """Daily report over the window's staging, written as the report table and read back."""
    target = target or f"{run_dir(spark, 'daily_trips_report')}/daily_trips_report"
    report = daily_report(_staged(spark, root, start, end, store), read_table(spark, root, "payment_types"))
    replace_table(report, target)
    return spark.read.parquet(target)


def staging_quality_checks(spark: SparkSession, root: str, start=DEFAULT_START,
                           end=DEFAULT_END, store: str | None = None) -> DataFrame:
    return staging_checks(_staged(spark, root, start, end, store))


def report_quality_checks(spark: SparkSession, root: str, start=DEFAULT_START,
                          end=DEFAULT_END, store: str | None = None) -> DataFrame:
    report = daily_report(_staged(spark, root, start, end, store), read_table(spark, root, "payment_types"))
    return report_checks(report)


def payment_lookup_checks(spark: SparkSession, root: str) -> DataFrame:
    return payment_checks(read_table(spark, root, "payment_types"))


def dim_payment_types(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The payment lookup as a typed table; its key checks run right after loading.

    A failing check raises, since every report depends on this lookup.
    """
    target = target or f"{run_dir(spark, 'dim_payment_types')}/dim_payment_types"
    replace_table(payment_dimension(read_table(spark, root, "payment_types")), target)
    loaded = spark.read.parquet(target)
    failed = payment_checks(loaded).where(~F.col("passed")).collect()
    if failed:
        raise ValueError(f"payment lookup checks failed: {[r.asDict() for r in failed]}")
    return loaded


def top_payment_types(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END,
                      k: int = 10, store: str | None = None) -> DataFrame:
    """The ``k`` payment names with the most staged trips in the window."""
    named = with_payment_name(_staged(spark, root, start, end, store),
                              read_table(spark, root, "payment_types"))
    return top_k(named, ["payment_type_name"], k)


# ------------------------------------------------------------- stored, windowed tables

STAGING_PARTITION = "pickup_date"
REPORT_PARTITION = "trip_date"


def _with_day(df: DataFrame, ts: str, day: str) -> DataFrame:
    return df.withColumn(day, F.to_date(ts))


def ensure_staging_table(spark: SparkSession, location: str) -> str:
    schema = _with_day(_staged_schema_frame(spark), "pickup_datetime", STAGING_PARTITION).schema
    return ensure_partitioned(spark, location, schema, STAGING_PARTITION)


LANDED_BATCH = "landed_batch"


def typed_landing(spark: SparkSession, arrivals: DataFrame, store: str) -> DataFrame:
    """Landed trips with their final types, stored by pickup day in the folder ``store``.

    ``arrivals`` streams the files of a landing table. Every call types and adds those
    that came since the last call; a batch that is repeated after a stop replaces
    itself. The extraction time stays text.
    """
    def typed(landing: DataFrame) -> DataFrame:
        return _with_day(_typed_landing(landing, F.col("extracted_at")), "pickup_datetime", STAGING_PARTITION)

    def add(landing: DataFrame, batch: int) -> None:
        rows = typed(landing).withColumn(LANDED_BATCH, F.lit(batch).cast("bigint"))
        insert_partitions(spark, rows, table, STAGING_PARTITION, overwrite=True)

    schema = typed(spark.createDataFrame([], LANDING)).withColumn(LANDED_BATCH, F.lit(0).cast("bigint")).schema
    table = ensure_partitioned(spark, f"{store}/trips", schema, STAGING_PARTITION, LANDED_BATCH)
    run_available(arrivals, add, f"{store}/seen_files")
    return spark.table(table).drop(LANDED_BATCH)


def landed_trips(spark: SparkSession, root: str, store: str) -> DataFrame:
    """:func:`typed_landing` of the landing table in ``root``."""
    return typed_landing(spark, table_stream(spark, root, "landing_trips", LANDING), store)


def _staged_schema_frame(spark: SparkSession) -> DataFrame:
    return stage_window(spark.createDataFrame([], LANDING))


def replace_staging_window(spark: SparkSession, staged: DataFrame, table: str, start, end) -> None:
    """Replace the window's rows of a stored staging table with fresh staging."""
    replace_window(spark, _with_day(staged, "pickup_datetime", STAGING_PARTITION), table,
                   "pickup_datetime", start, end, STAGING_PARTITION)


def staged_trips_incremental(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END,
                             stored_start="2022-02-01 00:00:00", stored_end="2022-05-01 00:00:00",
                             location: str | None = None) -> DataFrame:
    """Replace only the window's rows of a stored staging table.

    The stored table starts as staging over ``[stored_start, stored_end)``
    (when the location is new) and is partitioned by pickup day, as are the
    typed landing rows it is staged from.
    """
    location = location or f"{run_dir(spark, 'staged_trips_incremental')}/staged_trips"
    typed = landed_trips(spark, root, f"{location}_landing")
    table = ensure_staging_table(spark, location)
    if spark.table(table).isEmpty():
        replace_staging_window(spark, stage_typed_window(typed, stored_start, stored_end), table, stored_start, stored_end)
    replace_staging_window(spark, stage_typed_window(typed, start, end), table, start, end)
    return spark.table(table).select(*STAGED_COLUMNS)


def _months(first: str, last: str) -> list[tuple[str, str]]:
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        ny, nm = (y + (m == 12), m % 12 + 1)
        out.append((f"{y:04d}-{m:02d}-01 00:00:00", f"{ny:04d}-{nm:02d}-01 00:00:00"))
        y, m = ny, nm
    return out


def monthly_backfill_replay(spark: SparkSession, root: str, first_month: str = "2022-01",
                            last_month: str = "2023-12", location: str | None = None) -> DataFrame:
    """Rebuild staging month by month with window replacement.

    The landing text is typed once (:func:`typed_landing`). Each month then reads
    only its own days, keeps the newest delivery of each trip and replaces its
    window in the stored staging table, in order.
    """
    location = location or f"{run_dir(spark, 'monthly_backfill_replay')}/staged_trips"
    typed = landed_trips(spark, root, f"{location}_landing")
    table = ensure_staging_table(spark, location)
    for start, end in _months(first_month, last_month):
        replace_staging_window(spark, stage_typed_window(typed, start, end), table, start, end)
    return spark.table(table).select(*STAGED_COLUMNS)


def daily_trips_run(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END,
                    workspace: str | None = None) -> DataFrame:
    """The whole windowed job: stage, report, check, each stored output
    replaced only inside the window.

    ``start`` and ``end`` must be whole days. Check results are recorded per
    window (replacing an earlier run's results for the same window) and never
    stop the job. Returns the report rows for the window.
    """
    workspace = workspace or run_dir(spark, "daily_trips_run")
    return run_window(spark, landed_trips(spark, root, f"{workspace}/landing"),
                      read_table(spark, root, "payment_types"), start, end, workspace)


def run_window(spark: SparkSession, typed: DataFrame, payments: DataFrame, start, end,
               workspace: str) -> DataFrame:
    """:func:`daily_trips_run` over given typed landing rows, with its tables under ``workspace``.

    Both outputs are checked while they are written.
    """
    for bound in (start, end):
        if dt.datetime.fromisoformat(str(bound)).time() != dt.time(0):
            raise ValueError("report windows must start and end at midnight")
    staging = ensure_staging_table(spark, f"{workspace}/staged_trips")
    fresh, staging_results = quality.watch_checks(stage_typed_window(typed, start, end), "staged_trips", _staging_rules())
    replace_staging_window(spark, fresh, staging, start, end)
    staged = in_window(spark.table(staging), "pickup_datetime", start, end, STAGING_PARTITION)

    report, report_results = quality.watch_checks(daily_report(staged.select(*STAGED_COLUMNS), payments),
                                                  "daily_trips_report", _report_rules())
    report_table = ensure_partitioned(spark, f"{workspace}/daily_trips_report",
                                      report.schema, REPORT_PARTITION)
    report_rows = materialize(spark, report.select(
        *[c for c in REPORT_COLUMNS if c != REPORT_PARTITION], REPORT_PARTITION))
    day_start = dt.datetime.fromisoformat(str(start))
    day_end = dt.datetime.fromisoformat(str(end))
    _replace_days(spark, report_rows, report_table, day_start, day_end)

    checks = quality.union_checks([staging_results(), report_results()])
    window_label = f"{day_start.date().isoformat()}_{day_end.date().isoformat()}"
    checks_table = ensure_partitioned(
        spark, f"{workspace}/check_results",
        checks.withColumn("run_window", F.lit(window_label)).schema, "run_window")
    insert_partitions(spark, checks.withColumn("run_window", F.lit(window_label)),
                      checks_table, "run_window", overwrite=True)
    return spark.table(report_table).where(
        (F.col(REPORT_PARTITION) >= F.lit(day_start.date()))
        & (F.col(REPORT_PARTITION) < F.lit(day_end.date()))).select(*REPORT_COLUMNS)


def _replace_days(spark: SparkSession, rows: DataFrame, table: str, day_start, day_end) -> None:
    insert_partitions(spark, rows, table, REPORT_PARTITION, overwrite=True)
    filled = {r[0] for r in rows.select(REPORT_PARTITION).distinct().collect()}
    days, d = [], day_start.date()
    while d < day_end.date():
        days.append(d)
        d += dt.timedelta(days=1)
    clear_partitions(spark, table, REPORT_PARTITION, [x for x in days if x not in filled])
