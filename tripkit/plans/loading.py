"""Loading jobs: month windows into day-partitioned tables, restartable bulk
backfill, raw layout by service and month, JDBC export, CSV text parsing and
mirror selection for the monthly source files."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.functions.columns import ntz_literal
from tripkit.operators.sinks import (
    append,
    clear_partitions,
    ensure_partitioned,
    existing_partitions,
    has_table,
    insert_partitions,
    land_raw,
    load_window,
    load_file,
    materialize,
    read_jdbc,
    replace_table,
    write_jdbc,
)
from tripkit.operators.transforms import bounded_broadcast, conform_to, union_drifting
from tripkit.plans.daily import run_window, typed_landing
from tripkit.plans.landing import stringify_temporals, to_snake_case
from tripkit.plans.star_schema import build_star_schema
from tripkit.schemas import GREEN_RAW, LANDING, TAXI_ZONES, YELLOW_RAW
from tripkit.session import run_dir
from tripkit.sources import csv_text, manifest
from tripkit.sources.files import first_lines, header_layouts, load_seed
from tripkit.sources.streams import file_stream
from tripkit.sources.tables import read_table

PICKUP = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}
DAY = "pickup_date"


def month_bounds(month: str) -> tuple[dt.datetime, dt.datetime]:
    """``YYYY-MM`` -> [first instant of the month, first instant of the next)."""
    y, m = map(int, month.split("-"))
    return dt.datetime(y, m, 1), dt.datetime(y + (m == 12), m % 12 + 1, 1)


def months_between(first: str, last: str) -> list[str]:
    y, m = map(int, first.split("-"))
    out = []
    while f"{y:04d}-{m:02d}" <= last:
        out.append(f"{y:04d}-{m:02d}")
        y, m = y + (m == 12), m % 12 + 1
    return out


def _with_day_schema(raw: DataFrame, ts: str):
    return raw.withColumn(DAY, F.to_date(ts)).schema


def ensure_day_table(spark: SparkSession, raw: DataFrame, ts: str, location: str) -> str:
    """The service's day-partitioned table at ``location``: raw columns plus pickup_date."""
    return ensure_partitioned(spark, location, _with_day_schema(raw, ts), DAY)


def load_month_window(spark: SparkSession, root: str, month: str = "2022-02",
                      location: str | None = None) -> DataFrame:
    """Append one month of raw yellow trips to a day-partitioned table.

    The window is half-open: the last second of the month loads, midnight of
    the next month does not. A second load of the same month appends again.
    """
    location = location or f"{run_dir(spark, 'load_month_window')}/yellow"
    raw = read_table(spark, root, "yellow_trips")
    table = ensure_day_table(spark, raw, PICKUP["yellow"], location)
    start, end = month_bounds(month)
    load_window(spark, raw, table, PICKUP["yellow"], start, end, DAY)
    return spark.table(table)


def backfill_service(spark: SparkSession, raw: DataFrame, ts: str, location: str,
                     months: Sequence[str]) -> str:
    """Load the listed months of one service into its day-partitioned table.

    One scan and one write for all months: rows are kept only inside their
    month's half-open window (so stray dates never load), the days they fall
    on are overwritten, and days of those months left without rows are
    cleared. Reloading a month therefore replaces it, and a restart after a
    stop at any point converges to the same table.
    """
    table = ensure_day_table(spark, raw, ts, location)
    windows = [month_bounds(m) for m in months]
    cond = None
    for start, end in windows:
        c = (F.col(ts) >= ntz_literal(start)) & (F.col(ts) < ntz_literal(end))
        cond = c if cond is None else cond | c
    rows = raw.where(cond).withColumn(DAY, F.to_date(ts))
    days = set()
    for start, end in windows:
        d = start.date()
        while d < end.date():
            days.add(d)
            d += dt.timedelta(days=1)
    stored_days = existing_partitions(spark, table, DAY) & days
    insert_partitions(spark, rows, table, DAY, overwrite=True)
    if stored_days:
        filled = {r[0] for r in rows.select(DAY).distinct().collect()}
        clear_partitions(spark, table, DAY, sorted(stored_days - filled))
    return table


def backfill_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Rows per (service, pickup day) in the stored tables."""
    out = None
    for service, table in tables.items():
        part = (spark.table(table).groupBy(DAY).agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(service).alias("service_type"), DAY, "row_count"))
        out = part if out is None else out.unionByName(part)
    return out


def bulk_monthly_backfill(spark: SparkSession, root: str, first_month: str = "2022-01",
                          last_month: str = "2023-12",
                          services: Sequence[str] = ("yellow", "green"),
                          workspace: str | None = None) -> DataFrame:
    """Every month of raw yellow and green trips into one day-partitioned table
    per service; returns rows per service and pickup day."""
    workspace = workspace or run_dir(spark, "bulk_monthly_backfill")
    months = months_between(first_month, last_month)
    tables = {s: backfill_service(spark, read_table(spark, root, f"{s}_trips"), PICKUP[s],
                                  f"{workspace}/{s}_trips", months)
              for s in services}
    return backfill_counts(spark, tables)


def land_raw_by_month(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Lay raw yellow and green trips out by service, pickup year and month.

    Columns are aligned by name first, so one folder tree holds both
    services. Rewriting a month replaces only that month's folder.
    """
    location = location or f"{run_dir(spark, 'land_raw_by_month')}/raw"
    parts = []
    for service in ("yellow", "green"):
        raw = read_table(spark, root, f"{service}_trips")
        ts = PICKUP[service]
        parts.append(raw.withColumn("taxi_type", F.lit(service))
                     .withColumn("year", F.year(ts)).withColumn("month", F.month(ts)))
    land_raw(union_drifting(parts), location, ["taxi_type", "year", "month"])
    stored = spark.read.parquet(location)
    return (stored.groupBy("taxi_type", F.col("year").cast("int").alias("year"),
                           F.col("month").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("row_count")))


DERBY_MEMORY_URL = "jdbc:derby:memory:tripkit;create=true"


def export_trips_jdbc(spark: SparkSession, root: str, url: str = DERBY_MEMORY_URL,
                      table: str = "yellow_trips", batch_size: int = 100_000) -> DataFrame:
    """Write raw yellow trips to a database table (recreated) in batches; read it back by ranges of pickup zones.

    The default URL is an in-process Derby database, private to this JVM.
    """
    raw = read_table(spark, root, "yellow_trips")
    write_jdbc(raw, url, table, batch_size)
    back = read_jdbc(spark, url, table, "PULocationID")
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in raw.schema.fields])


def _store_outcomes(flagged: DataFrame, path: str) -> None:
    """Store parsed and rejected lines in folders of their own, in one pass."""
    outcome = F.when(F.col("rejected"), "quarantine").otherwise("parsed")
    replace_table(flagged.withColumn("outcome", outcome).drop("rejected"), path, partition_by=["outcome"])


def parse_trip_csv(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Typed rows from raw CSV text; rejected lines go to a quarantine table."""
    workspace = workspace or run_dir(spark, "parse_trip_csv")
    flagged = csv_text.parse_flagged(read_table(spark, root, "csv_lines"))
    _store_outcomes(flagged, f"{workspace}/lines")
    stored = spark.read.parquet(f"{workspace}/lines")
    return stored.where(F.col("outcome") == "parsed").select(*csv_text.OUTPUT_COLUMNS)


def quarantined_lines(spark: SparkSession, workspace: str) -> DataFrame:
    """The lines :func:`parse_trip_csv` set aside: file name, line number and text."""
    stored = spark.read.parquet(f"{workspace}/lines")
    return stored.where(F.col("outcome") == "quarantine").select("file_name", "line_number", "line")


def first_available_files(spark: SparkSession, root: str) -> DataFrame:
    """Per service, month and chunk, the most preferred mirror that fetched and parsed."""
    return manifest.require_some_available(manifest.first_available(read_table(spark, root, "trip_files")))


def fetch_manifest(spark: SparkSession, root: str, services: Sequence[str] = ("yellow", "green"),
                   start: str = "2021-11-15", end: str = "2024-02-10",
                   mirrors: Sequence[tuple[str, str]] = manifest.MIRRORS) -> DataFrame:
    """Every file an ingestion run may fetch: one per service, month and mirror.

    Both end months count whole. ``listed`` says whether the catalogue has the
    address, ``fetched`` whether it was fetched from there and parsed.
    """
    wanted = manifest.mirror_candidates(manifest.month_manifest(spark, services, start, end), mirrors)
    known = (read_table(spark, root, "trip_files").join(bounded_broadcast(wanted.select("uri")), "uri", "left_semi")
             .groupBy("uri").agg(F.max(manifest.usable_file()).alias("fetched")))
    return wanted.join(known, "uri", "left").select(
        "taxi_type", "period", "mirror_rank", "file_format", "uri",
        F.col("fetched").isNotNull().alias("listed"), F.coalesce("fetched", F.lit(False)).alias("fetched"))


def files_to_daily_report(spark: SparkSession, root: str, start: str = "2022-01-01 00:00:00",
                          end: str = "2024-01-01 00:00:00", workspace: str | None = None,
                          run_time: dt.datetime | None = None) -> DataFrame:
    """The whole daily run from source files to the report by day, service and payment name.

    Each chunk's most preferred usable file is parsed. Accepted trips are
    appended to the landing table with their lineage, rejected lines go to a
    quarantine (of the last run), and the window is staged, reported and
    checked. A rerun lands the trips again and leaves the report as it is.
    """
    workspace = workspace or run_dir(spark, "files_to_daily_report")
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    chosen = first_available_files(spark, root).where("status = 'loaded'").select("file_id", "uri", "taxi_type")
    lines = read_table(spark, root, "trip_file_lines").join(bounded_broadcast(chosen), "file_id")
    _store_outcomes(csv_text.parse_raw_trips(lines, "file_id"), f"{workspace}/lines")
    parsed = spark.read.parquet(f"{workspace}/lines").where("outcome = 'parsed'")
    trips = (to_snake_case(parsed).withColumnRenamed("uri", "_source_url")
             .withColumn("extracted_at", F.lit(run_time.strftime("%Y-%m-%dT%H:%M:%S.%f"))))
    append(conform_to(stringify_temporals(trips), LANDING), f"{workspace}/landing_trips")
    arrivals = file_stream(spark, f"{workspace}/landing_trips", LANDING)
    return run_window(spark, typed_landing(spark, arrivals, f"{workspace}/landing"),
                      read_table(spark, root, "payment_types"), start, end, workspace)


def load_database_from_mirrors(spark: SparkSession, root: str, url: str = DERBY_MEMORY_URL,
                               batch_size: int = 100_000, workspace: str | None = None) -> DataFrame:
    """Load every chunk's first sound file into a database table per service.

    Files are tried by mirror preference. A file without a header or with a line
    that does not parse fails, leaves no rows and the next mirror is tried. All
    files are parsed in one pass, so a failure costs no further scan. The tables
    ``<service>_trips`` are recreated. Returns one row per file tried with its
    rows, the seconds of the step that settled it and its status.
    """
    workspace = workspace or run_dir(spark, "load_database_from_mirrors")
    started = time.monotonic()
    lines = read_table(spark, root, "trip_file_lines")
    replace_table(csv_text.parse_raw_trips(lines, "file_id").drop("line"), f"{workspace}/lines")
    parsed = spark.read.parquet(f"{workspace}/lines")
    counts = parsed.groupBy("file_id").agg(F.count_if(~F.col("rejected")).alias("accepted"),
                                           F.count_if("rejected").alias("bad"))
    headed = lines.where("line_number = 1").select("file_id").distinct().withColumn("headed", F.lit(True))
    sound = F.coalesce(F.col("headed") & (F.coalesce("bad", F.lit(0)) == 0), F.lit(False))
    before = (Window.partitionBy("taxi_type", "period", "chunk").orderBy("mirror_rank", "file_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    tried = materialize(spark, read_table(spark, root, "trip_files").join(headed, "file_id", "left")
                        .join(counts, "file_id", "left").withColumn("sound", sound)
                        .withColumn("settled", F.coalesce(F.max("sound").over(before), F.lit(False)))
                        .where("not settled")
                        .select("file_id", "taxi_type", "period", "chunk", "sound", "accepted"))
    seconds = {False: time.monotonic() - started}
    for service, schema in (("yellow", YELLOW_RAW), ("green", GREEN_RAW)):
        started = time.monotonic()
        files = tried.where(F.col("sound") & (F.col("taxi_type") == service)).select("file_id")
        write_jdbc(parsed.join(files, "file_id", "left_semi").select(*schema.names), url, f"{service}_trips", batch_size)
        seconds[service] = time.monotonic() - started
    took = F.when(~F.col("sound"), seconds[False])
    for service in ("yellow", "green"):
        took = took.when(F.col("taxi_type") == service, seconds[service])
    return tried.select("file_id", "taxi_type", "period", "chunk",
                        F.when(F.col("sound"), F.coalesce("accepted", F.lit(0))).otherwise(0).cast("long").alias("rows_loaded"),
                        took.otherwise(0.0).cast("double").alias("seconds"),
                        F.when(F.col("sound"), "ok").otherwise("failed").alias("status"))


def load_files_to_database(spark: SparkSession, files: Mapping[str, tuple[str, T.StructType]],
                           url: str = DERBY_MEMORY_URL, batch_size: int = 100_000) -> DataFrame:
    """Replace one database table per file and report each load.

    ``files`` maps table names to a file and its layout. A file that can't be read is
    reported as ``failed``, leaves its table as it was and doesn't stop the run.
    ``rows_in_table`` counts the table after the load.
    """
    report = []
    for table, (path, schema) in files.items():
        stats = load_file(spark, path, table, schema, url, batch_size)
        held = spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {table}) c").first()[0] if has_table(spark, url, table) else 0
        report.append((table, stats["status"], stats["rows_loaded"], int(held), stats["seconds"]))
    return spark.createDataFrame(report, "table_name string, status string, rows_loaded bigint, rows_in_table bigint, "
                                         "seconds double")


def warehouse_from_csv(spark: SparkSession, trip_files: Mapping[str, str], zones_file: str,
                       first_month: str = "2022-01", last_month: str = "2023-12",
                       workspace: str | None = None) -> DataFrame:
    """Build the whole warehouse from text files, up to the monthly zone revenue.

    ``trip_files`` maps each service to a pattern of its CSV files, which may order
    their columns differently. They are read as one external table and parsed once; rejected
    lines stay in ``<service>_lines`` with outcome ``quarantine``. The months load
    into a day-partitioned table per service, zones come from a typed seed, and the
    star schema is built over both. A rerun gives the same rows.
    """
    workspace = workspace or run_dir(spark, "warehouse_from_csv")
    months = months_between(first_month, last_month)
    raw = {}
    for service, schema in (("yellow", YELLOW_RAW), ("green", GREEN_RAW)):
        lines = f"{workspace}/{service}_lines"
        _store_outcomes(csv_text.trip_files_table(spark, f"{service}_files", trip_files[service]), lines)
        parsed = spark.read.parquet(lines).where("outcome = 'parsed'").select(*schema.names)
        raw[service] = spark.table(backfill_service(spark, parsed, PICKUP[service], f"{workspace}/{service}_trips", months))
    replace_table(load_seed(spark, zones_file, TAXI_ZONES), f"{workspace}/taxi_zones")
    return build_star_schema(spark, raw["yellow"], raw["green"], spark.read.parquet(f"{workspace}/taxi_zones"), workspace)


def ingest_trips(spark: SparkSession, root: str, services: Sequence[str] = ("yellow", "green"),
                 start: str = "2022-01-01", end: str = "2023-12-31",
                 run_time: dt.datetime | None = None) -> DataFrame:
    """The fetch plan of an ingestion run: for every requested service and month
    (both end months included) and every file chunk listed for it, the chosen
    mirror, or ``missing``; each row carries the run's extraction time.

    :func:`ingest_files` then reads the chosen files and appends their rows.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    wanted = manifest.month_manifest(spark, services, start, end)
    catalogue = read_table(spark, root, "trip_files").join(
        wanted.select("taxi_type", "period"), ["taxi_type", "period"], "left_semi")
    plan = manifest.require_some_available(manifest.first_available(catalogue))
    months_without_files = wanted.join(catalogue, ["taxi_type", "period"], "left_anti").select(
        "taxi_type", "period", F.lit(None).cast("int").alias("chunk"),
        F.lit(None).cast("bigint").alias("file_id"), F.lit(None).cast("int").alias("mirror_rank"),
        F.lit(None).cast("string").alias("file_format"), F.lit(None).cast("string").alias("uri"),
        F.lit("missing").alias("status"))
    return plan.unionByName(months_without_files).withColumn(
        "extracted_at", F.lit(run_time.strftime("%Y-%m-%dT%H:%M:%S.%f")))


# Tries until a file that does not answer is given up.
TRIES = 3


# Rows of some files, with the addresses of those that are complete.
_Read = tuple[DataFrame, list[str]]


def _read_apart(files: list[str], read: Callable[[list[str]], _Read]) -> list[_Read]:
    """Results of ``read`` over the files that can be read.

    All are read together. After a failure both halves are read on their own, until
    the broken files are alone.
    """
    if not files:
        return []
    try:
        return [read(files)]
    except (Py4JJavaError, PySparkException):
        if len(files) == 1:
            return []
    half = len(files) // 2
    return _read_apart(files[:half], read) + _read_apart(files[half:], read)


def land_files_with_retries(spark: SparkSession, files: DataFrame, landing: str,
                            run_time: dt.datetime | None = None) -> DataFrame:
    """Land the first sound file of every (taxi_type, period, chunk); one row per file tried.

    ``files`` is a file catalogue whose ``read_from`` says where a fetched copy lies.
    Mirrors are tried by ``mirror_rank``, then ``file_id``. A file answers on try
    number ``attempts``, or is given up after ``TRIES`` (``no_answer``); one that
    answers with another status than 200 is ``unavailable``; one that breaks off, has no
    header or a line that does not parse is ``unreadable``. Then the next mirror is
    tried. Only whole files are ``landed``: their rows are appended to the landing table
    with run time, address and service. If no file lands the run fails.

    The catalogue, one row per file, is held by the driver. Every pass reads the next
    file of all open chunks together, so there are as many passes as mirrors.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    chunks: dict[tuple, list] = {}
    for row in files.orderBy("mirror_rank", "file_id").collect():
        chunks.setdefault((row.taxi_type, row.period, row.chunk), []).append(row)
    tried, landed_any = [], False

    def settle(file, outcome: str, rows: int = 0) -> None:
        tried.append((file.file_id, min(max(file.attempts or 1, 1), TRIES), outcome, rows))

    while chunks:
        reading = {}
        for chunk, mirrors in list(chunks.items()):
            while mirrors:
                file = mirrors.pop(0)
                if file.http_status is None or (file.attempts or 1) > TRIES:
                    settle(file, "no_answer")
                elif file.http_status != 200:
                    settle(file, "unavailable")
                else:
                    reading[chunk] = file
                    break
            else:
                del chunks[chunk]
        for service in sorted({f.taxi_type for f in reading.values()}):
            sound = _land_sound(spark, [f for f in reading.values() if f.taxi_type == service], landing, run_time)
            for chunk, file in reading.items():
                if file.taxi_type == service:
                    settle(file, *(("landed", sound[file.file_id]) if file.file_id in sound else ("unreadable",)))
                    if file.file_id in sound:
                        landed_any = True
                        del chunks[chunk]
    if not landed_any:
        raise manifest.NoFilesAvailable("no file could be fetched and read")
    outcomes = spark.createDataFrame(tried, "file_id bigint, tries int, outcome string, rows_landed bigint")
    return files.join(outcomes, "file_id").select("file_id", "taxi_type", "period", "chunk", "mirror_rank", "file_format",
                                                  "uri", "tries", "outcome", "rows_landed")


def _whole_parquet(rows: DataFrame, kept: DataFrame, paths: list[str]) -> list[str]:
    """Addresses of the files of which every row was read.

    ``rows`` and ``kept`` are the scan, which skips what it can't read, and its stored
    result. A footer says how many rows there are. Files without rows are opened.
    """
    stated = rows.groupBy(F.regexp_replace("file_name", ":///", ":/").alias("_path")).agg(F.count("*").alias("stated"))
    found = stated.join(kept.groupBy("_path").agg(F.count("*").alias("held")), "_path", "left").collect()
    known = {row._path for row in found}
    rest = [path for path in paths if _qualified(kept.sparkSession, path) not in known]
    return [row._path for row in found if row.held == row.stated] + (_without_rows(kept.sparkSession, rest) if rest else [])


def _without_rows(spark: SparkSession, paths: list[str]) -> list[str]:
    """Addresses of the Parquet files that are sound but hold no rows. Such a file is little more than its footer."""
    def opened(batches):
        for batch in batches:
            for path, content in zip(*(column.to_pylist() for column in batch.columns)):
                try:
                    rows = pq.read_metadata(pa.BufferReader(content)).num_rows
                except (pa.ArrowInvalid, OSError):
                    continue
                if not rows:
                    yield pa.record_batch([pa.array([path])], names=["path"])
    small = spark.read.format("binaryFile").load(paths).where("length < 1000000").select("_metadata.file_path", "content")
    return [row.path.replace(":///", ":/") for row in small.mapInArrow(opened, "path string").collect()]


def _land_sound(spark: SparkSession, files: list, landing: str, run_time: dt.datetime) -> dict[int, int]:
    """Append the rows of one service's sound files to the landing table; number of rows by file."""
    by_path = {_qualified(spark, f.read_from): f for f in files}
    tags = spark.createDataFrame([(path, f.file_id, f.uri, f.taxi_type) for path, f in by_path.items()],
                                 "_path string, file_id long, _source_url string, taxi_type string")

    def tagged(rows: DataFrame) -> DataFrame:
        path = F.regexp_replace("file_name", ":///", ":/")
        return materialize(spark, rows.withColumn("_path", path).join(bounded_broadcast(tags), "_path"))

    def read_text(paths: list[str]) -> _Read:
        rows = tagged(csv_text.read_trip_files(spark, paths))
        return rows, [row.path.replace(":///", ":/") for row in first_lines(spark, paths).collect()]

    def read_parquet(paths: list[str]) -> list[_Read]:
        reader = spark.read.options(mergeSchema=True, ignoreCorruptFiles=True)
        try:
            rows = reader.parquet(*paths).select("*", F.col("_metadata.file_path").alias("file_name"), F.lit(False).alias("rejected"))
        except AnalysisException:  # no file has a footer
            return []
        kept = tagged(rows)
        return [(kept, _whole_parquet(rows, kept, paths))]

    columnar = [f.read_from for f in files if f.file_format == "parquet"]
    found = (_read_apart([f.read_from for f in files if f.file_format != "parquet"], read_text)
             + (read_parquet(columnar) if columnar else []))
    if not found:
        return {}
    rows = union_drifting([frame for frame, _ in found])
    sound = {by_path[path].file_id: 0 for _, complete in found for path in complete}
    for row in rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"), F.count_if("rejected").alias("bad")).collect():
        if row.bad:
            sound.pop(row.file_id, None)
        else:
            sound[row.file_id] = row.n
    whole = spark.createDataFrame([(file_id,) for file_id in sound], "file_id long")
    kept = rows.join(bounded_broadcast(whole), "file_id", "left_semi").withColumn(
        "extracted_at", F.lit(run_time.strftime("%Y-%m-%dT%H:%M:%S.%f")))
    append(conform_to(stringify_temporals(to_snake_case(kept)), LANDING), landing)
    return sound


def ingest_files(spark: SparkSession, plan: DataFrame, landing_path: str,
                 landing_schema: T.StructType | None = None) -> int:
    """Read every ``loaded`` file of a fetch plan and append its rows to the landing table.

    Files are grouped by service and format and read with one native scan per
    group and, for CSV, per header (``csv`` and ``csv_gz``). A row of a file that
    the plan does not name stops the job. Each row is tagged
    with the file it came from (``_source_url``: the plan's ``uri``), its
    service and the run's extraction time; columns are renamed to snake case,
    time-like columns stored as text, and files of drifting schemas aligned by
    name. A plan may carry ``read_from``, the location the fetched copy was
    staged at; it is read instead of ``uri``. With ``landing_schema`` the
    rows are cast to that layout by name before they are appended. Returns
    the rows appended.
    """
    has_copy = "read_from" in plan.columns
    chosen = plan.where(F.col("status") == "loaded").select(
        "uri", F.col("read_from") if has_copy else F.col("uri").alias("read_from"),
        "file_format", "taxi_type", "extracted_at").collect()
    if not chosen:
        return 0
    groups: dict[tuple[str, str], list] = {}
    for row in chosen:
        fmt = "parquet" if row.file_format == "parquet" else "csv"
        groups.setdefault((fmt, row.taxi_type), []).append(row)
    scans = []
    for (fmt, _), rows in sorted(groups.items()):
        paths = [r.read_from for r in rows]
        if fmt == "parquet":
            scans.append((rows, spark.read.option("mergeSchema", "true").parquet(*paths)))
        else:
            scans += [(rows, spark.read.csv(files, header=True, inferSchema=True, enforceSchema=False))
                      for files in header_layouts(spark, paths)]
    frames = []
    for rows, df in scans:
        tags = spark.createDataFrame(
            [(_qualified(spark, r.read_from), r.uri, r.taxi_type, r.extracted_at) for r in rows],
            "_path string, _source_url string, taxi_type string, extracted_at string")
        df = to_snake_case(df).withColumn("_path", F.regexp_replace("_metadata.file_path", ":///", ":/"))
        unknown = F.raise_error(F.concat(F.lit("no planned file at "), F.col("_path")))
        df = (df.join(bounded_broadcast(tags), "_path", "left")
              .withColumn("_source_url", F.coalesce("_source_url", unknown)).drop("_path"))
        frames.append(stringify_temporals(df))
    landed = union_drifting(frames)
    if landing_schema is not None:
        landed = conform_to(landed, landing_schema)
    landed = materialize(spark, landed)
    landed.write.mode("append").parquet(landing_path)
    return landed.count()


def _qualified(spark: SparkSession, uri: str) -> str:
    """The address under which Spark reports a file, with special characters encoded."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return path.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toUri().toString().replace(":///", ":/", 1)
