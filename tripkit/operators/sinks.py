"""Sinks: replace, append, window replacement on day-partitioned tables, merge,
delete+insert, fingerprint-deduplicated append, raw layout, JDBC and file loads.

Storage is plain Parquet. Day-partitioned tables are external catalog tables
over a folder, so Spark itself tracks and drops their partitions. Every
rewrite of a table that is also its own input first stores the new rows as
Parquet in the shared folder, which cuts the lineage back to the files about to
be replaced and lets a retried task recompute from stable data. A note beside
the table names that copy until the rewrite is complete. If a job stops in
between, whoever opens or rewrites the table next finishes the rewrite first.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.functions.columns import ntz_literal
from tripkit.operators.transforms import in_window
from tripkit.session import run_dir, session_conf
from tripkit.sources.files import read_any


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Drop and rebuild the table at ``path`` (full refresh).

    ``df`` must not read ``path``; use :func:`rewrite_table` for that.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing rows; every read recomputes it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Add rows to the table at ``path``; duplicates stay."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _store(spark: SparkSession, df: DataFrame) -> str:
    path = f"{run_dir(spark, 'stored')}/rows"
    df.write.parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and continue from that copy.

    Later reads take only the columns they need.
    """
    return df.sparkSession.read.schema(df.schema).parquet(_store(spark, df))


# ------------------------------------------------------------ rewrites that can be finished later

# What an unfinished rewrite still has to do: the stored copy of the new rows, the columns
# they are partitioned by, whether other partitions stay, and the partitions to empty.
NOTE = "rows string, partition_by array<string>, others_stay boolean, emptied array<string>"


def _note_path(location: str) -> str:
    return f"{location.rstrip('/')}.rewrite"


def _write_note(spark: SparkSession, location: str, *note) -> None:
    """Put ``note`` beside the table, or clear it if none is given.

    A stop while writing leaves no note; then the rewrite has not begun or is complete.
    """
    spark.createDataFrame([note] if note else [], NOTE).coalesce(1).write.mode("overwrite").json(_note_path(location))


def _read_note(spark: SparkSession, location: str):
    if not _path_exists(spark, _note_path(location)):
        return None
    return spark.read.schema(NOTE).json(_note_path(location)).first()


def finish_rewrite(spark: SparkSession, path: str) -> bool:
    """Complete a rewrite of the table at ``path`` that an earlier job left unfinished.

    The functions that rewrite a table call this first; a job that only reads
    one can do so too. Returns whether there was anything to finish.
    """
    note = _read_note(spark, path)
    if note is None:
        return False
    _apply(spark, spark.read.parquet(note.rows), path, note.partition_by, note.others_stay)
    return True


def _apply(spark: SparkSession, rows: DataFrame, path: str, partition_by: Sequence[str], others_stay: bool) -> None:
    if others_stay:
        with session_conf(rows.sparkSession, PARTITIONED_WRITE_CONF):
            rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        replace_table(rows, path, partition_by)
    _write_note(spark, path)


def rewrite_table(spark: SparkSession, df: DataFrame, path: str,
                  partition_by: Sequence[str] = (), others_stay: bool = False) -> None:
    """Replace the table at ``path`` with rows computed from that same table.

    With ``others_stay`` only the partitions that ``df`` has rows for are replaced.
    """
    copy = _store(spark, df)
    _write_note(spark, path, copy, list(partition_by), others_stay, [])
    _apply(spark, df.sparkSession.read.schema(df.schema).parquet(copy), path, partition_by, others_stay)


# ------------------------------------------------------------ day-partitioned tables

def table_name_for(location: str) -> str:
    """A stable catalog name for the external table stored at ``location``."""
    return "tk_" + hashlib.sha1(location.encode()).hexdigest()[:20]


def ensure_partitioned(spark: SparkSession, location: str, schema: T.StructType,
                       *partition_cols: str) -> str:
    """Create the partitioned external table over ``location`` if absent.

    Partitions already in the folder are registered, so a table written by an
    earlier session is picked up as it is, and a replacement of partitions that
    was left unfinished is completed. Returns the catalog name.
    """
    name = table_name_for(location)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    if not spark.catalog.tableExists(name):
        by = ", ".join(f"`{c}`" for c in partition_cols)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet PARTITIONED BY ({by}) LOCATION '{location}'")
        if _path_exists(spark, location):
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    _finish_partitions(spark, name, location)
    return name


def _partition_values_literal(value) -> str:
    return f"DATE'{value.isoformat()}'" if isinstance(value, dt.date) else f"'{value}'"


# Settings for partitioned writes. The rows are rebalanced on the partition
# columns: each partition value goes to one task (one file), and adaptive
# execution splits a value too large for one task. Coalescing is off so small
# partition values are spread over all tasks instead of being packed into a
# few, which would serialize the per-file cost; it adds no files.
PARTITIONED_WRITE_CONF = {
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _balanced(df: DataFrame, *partition_cols: str) -> DataFrame:
    return df.hint("rebalance", *partition_cols)


def insert_partitions(spark: SparkSession, df: DataFrame, table: str, partition_col: str,
                      overwrite: bool) -> None:
    """Append to, or dynamically overwrite, the partitions ``df`` has rows for.

    The settings go on the session that owns ``df``: inside a streaming
    ``foreachBatch`` that is a clone of ``spark``, and the write follows its
    settings, not the outer session's.
    """
    ordered = df.select(*spark.table(table).columns)
    with session_conf(df.sparkSession, PARTITIONED_WRITE_CONF):
        _balanced(ordered, partition_col).write.insertInto(table, overwrite=overwrite)


def existing_partitions(spark: SparkSession, table: str, partition_col: str) -> set:
    """Values of the table's registered partitions (catalog metadata, no data read)."""
    out = set()
    prefix = f"{partition_col}="
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        text = row[0]
        if text.startswith(prefix):
            value = text[len(prefix):]
            out.add(None if value == "__HIVE_DEFAULT_PARTITION__" else _parse_date(value))
    return out


def _parse_date(text: str):
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return text


def clear_partitions(spark: SparkSession, table: str, partition_col: str, values) -> None:
    """Empty the listed partitions that exist and drop them from the table.

    A static-partition INSERT OVERWRITE of no rows makes Spark delete the
    partition's files; the partitions are then dropped from the catalog.
    """
    present = existing_partitions(spark, table, partition_col)
    values = [v for v in values if v in present]
    if not values:
        return
    data_fields = [f for f in spark.table(table).schema.fields if f.name != partition_col]
    empty = spark.createDataFrame([], T.StructType(data_fields))
    view = f"{table}_empty"
    empty.createOrReplaceTempView(view)
    try:
        for value in values:
            spark.sql(f"INSERT OVERWRITE TABLE {table} "
                      f"PARTITION (`{partition_col}` = {_partition_values_literal(value)}) "
                      f"SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    specs = ", ".join(f"PARTITION (`{partition_col}` = {_partition_values_literal(v)})"
                      for v in values)
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def _location(spark: SparkSession, table: str) -> str:
    # The table's details come after its columns, one of which may have the same name.
    return spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").collect()[-1]["data_type"]


def _finish_partitions(spark: SparkSession, table: str, location: str) -> None:
    note = _read_note(spark, location)
    if note is not None:
        _apply_partitions(spark, spark.read.parquet(note.rows), table, location, note.partition_by[0],
                          [_parse_date(v) for v in note.emptied])


def _apply_partitions(spark: SparkSession, rows: DataFrame, table: str, location: str, partition_col: str, emptied) -> None:
    insert_partitions(spark, rows, table, partition_col, overwrite=True)
    clear_partitions(spark, table, partition_col, emptied)
    _write_note(spark, location)


def replace_partitions(spark: SparkSession, df: DataFrame, table: str, partition_col: str, present=()) -> None:
    """Overwrite the partitions that ``df`` has rows for; ``df`` may read ``table``.

    Partitions listed in ``present`` that get no rows are removed. If the job
    stops halfway, opening or rewriting the table again completes the replacement.
    """
    location = _location(spark, table)
    copy = _store(spark, df)
    rows = df.sparkSession.read.schema(df.schema).parquet(copy)
    filled = {r[0] for r in rows.select(partition_col).distinct().collect()} if present else set()
    emptied = [v for v in present if v not in filled]
    _write_note(spark, location, copy, [partition_col], True, [str(v) for v in emptied])
    _apply_partitions(spark, rows, table, location, partition_col, emptied)


def load_window(spark: SparkSession, source: DataFrame, table: str, ts: str, start, end,
                partition_col: str = "pickup_date") -> None:
    """Append the rows with ``start <= ts < end`` to a day-partitioned table.

    Rows dated outside the window are discarded, so no stray day folders appear.
    """
    rows = in_window(source, ts, start, end).withColumn(partition_col, F.to_date(F.col(ts)))
    insert_partitions(spark, rows, table, partition_col, overwrite=False)


def _ts_lit(value) -> Column:
    return ntz_literal(value)


def _days(start, end) -> list:
    s = dt.datetime.fromisoformat(start) if isinstance(start, str) else start
    e = dt.datetime.fromisoformat(end) if isinstance(end, str) else end
    last = (e - dt.timedelta(microseconds=1)).date()
    day, out = s.date(), []
    while day <= last:
        out.append(day)
        day += dt.timedelta(days=1)
    return out


def replace_window(spark: SparkSession, incoming: DataFrame, table: str, ts: str, start, end,
                   partition_col: str = "pickup_date") -> None:
    """Delete the table's rows with ``start <= ts < end``, then insert the
    incoming rows that fall in that window.

    Only the day partitions the window touches are rewritten. On a day the
    window covers in part, the stored rows outside the window are carried over.
    Days of the window left with no rows are removed. Rerunning the same
    replacement gives the same table, and adjacent windows compose. A replacement
    that stopped halfway is completed before the next one starts.
    """
    _finish_partitions(spark, table, _location(spark, table))
    present = existing_partitions(spark, table, partition_col)
    stored_days = [d for d in _days(start, end) if d in present]
    stored = spark.table(table)
    new_rows = (in_window(incoming, ts, start, end).withColumn(partition_col, F.to_date(F.col(ts)))
                .select(*stored.columns))
    if stored_days:
        lo, hi = _ts_lit(start), _ts_lit(end)
        inside = (F.col(ts) >= lo) & (F.col(ts) < hi)
        kept = stored.where(F.col(partition_col).isin(stored_days)).where(~inside | F.col(ts).isNull())
        new_rows = kept.unionByName(new_rows)
    replace_partitions(spark, new_rows, table, partition_col, stored_days)


# ------------------------------------------------------------------ keyed rewrites

def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


class DuplicateKeyError(ValueError):
    """Incoming rows repeat a key that a merge must match to one row."""


# Column of a key-bucketed table: a hash bucket of the row's key, used as the
# partition folder so a keyed rewrite touches only the buckets it needs.
KEY_BUCKET = "_key_bucket"


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def write_keyed(df: DataFrame, path: str, keys: Sequence[str], buckets: int) -> None:
    """Store ``df`` at ``path`` partitioned by a hash bucket of ``keys`` (full refresh)."""
    replace_table(df.withColumn(KEY_BUCKET, key_bucket(keys, buckets)), path, [KEY_BUCKET])


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a key-bucketed table, without its bucket column."""
    return spark.read.parquet(path).drop(KEY_BUCKET)


def _rewrite_keyed(spark: SparkSession, incoming: DataFrame, target_path: str,
                   keys: Sequence[str], keep_unmatched) -> None:
    """Rewrite only the key buckets ``incoming`` falls into.

    ``keep_unmatched(stored, incoming_keys)`` returns the stored rows that
    survive. The bucket count is read from the stored layout.
    """
    stored_all = spark.read.parquet(target_path)
    n = _bucket_count(spark, target_path)
    # A hash depends on the type, so keys take the stored one first.
    incoming = incoming.withColumns({k: F.col(k).cast(stored_all.schema[k].dataType) for k in keys})
    arriving = incoming.withColumn(KEY_BUCKET, key_bucket(keys, n))
    touched = [r[0] for r in arriving.select(KEY_BUCKET).distinct().collect()]
    stored = stored_all.where(F.col(KEY_BUCKET).isin(touched))
    kept = keep_unmatched(stored, arriving.select(*keys))
    rewrite_table(spark, kept.unionByName(arriving.select(*stored_all.columns)), target_path,
                  [KEY_BUCKET], others_stay=True)


_BUCKET_FILE = "_key_buckets"


def create_keyed(spark: SparkSession, df: DataFrame, path: str, keys: Sequence[str],
                 buckets: int) -> None:
    """Create a key-bucketed table; the bucket count is recorded beside the data."""
    write_keyed(df, path, keys, buckets)
    spark.createDataFrame([(buckets,)], "buckets int").write.mode("overwrite").json(
        f"{path.rstrip('/')}/{_BUCKET_FILE}")


def _bucket_count(spark: SparkSession, path: str) -> int:
    return spark.read.json(f"{path.rstrip('/')}/{_BUCKET_FILE}").first()["buckets"]


def merge(spark: SparkSession, incoming: DataFrame, target_path: str, keys: Sequence[str]) -> None:
    """Upsert by key: matching stored rows are replaced, new keys inserted.

    Keys match with NULL equal to NULL. An incoming key held twice is
    rejected before anything is written. A key-bucketed target (made by
    :func:`create_keyed`) is rewritten only in the buckets the incoming keys
    fall into; a plain target is rewritten whole.
    """
    dupes = incoming.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dupes:
        raise DuplicateKeyError(f"incoming rows repeat key {dupes[0].asDict()}")

    def unmatched(stored: DataFrame, incoming_keys: DataFrame) -> DataFrame:
        return stored.join(incoming_keys, _null_safe_on(stored, incoming_keys, keys), "left_anti")

    _rewrite(spark, incoming, target_path, keys, unmatched)


def delete_insert(spark: SparkSession, incoming: DataFrame, target_path: str,
                  keys: Sequence[str]) -> None:
    """Delete every stored row whose key arrives, then insert all incoming rows.

    Keys may repeat on both sides; NULL matches NULL. Key-bucketed targets are
    rewritten only in the buckets touched, as in :func:`merge`.
    """
    def unmatched(stored: DataFrame, incoming_keys: DataFrame) -> DataFrame:
        distinct_keys = incoming_keys.distinct()
        return stored.join(distinct_keys, _null_safe_on(stored, distinct_keys, keys), "left_anti")

    _rewrite(spark, incoming, target_path, keys, unmatched)


def _rewrite(spark: SparkSession, incoming: DataFrame, target_path: str, keys: Sequence[str],
             keep_unmatched) -> None:
    finish_rewrite(spark, target_path)
    if _path_exists(spark, f"{target_path.rstrip('/')}/{_BUCKET_FILE}"):
        _rewrite_keyed(spark, incoming, target_path, keys, keep_unmatched)
        return
    target = spark.read.parquet(target_path)
    kept = keep_unmatched(target, incoming.select(*keys))
    rewrite_table(spark, kept.unionByName(incoming.select(*target.columns)), target_path)


def ensure_bucketed(spark: SparkSession, location: str, schema: T.StructType, bucket_col: str,
                    buckets: int, name: str | None = None) -> str:
    """Create the external table over ``location``, bucketed by ``bucket_col``, if absent."""
    name = name or table_name_for(location)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
                  f"CLUSTERED BY (`{bucket_col}`) INTO {buckets} BUCKETS LOCATION '{location}'")
    return name


def append_new(spark: SparkSession, incoming: DataFrame, target: str,
               fingerprint_col: str = "row_fingerprint", buckets: int | None = None) -> int:
    """Append only rows whose fingerprint is neither stored nor earlier in the batch.

    ``incoming`` carries its fingerprint column. The target is a table stored
    at the path ``target``, bucketed by fingerprint into ``buckets`` (default:
    the session's shuffle partitions), a number recorded beside the data so that
    later sessions read the layout it was written with. The
    stored side of the anti join is then already partitioned by fingerprint:
    each load shuffles only its own batch, never the stored fingerprints.
    Returns the rows appended.
    """
    if _path_exists(spark, f"{target.rstrip('/')}/{_BUCKET_FILE}"):
        n = _bucket_count(spark, target)
    else:
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.createDataFrame([(n,)], "buckets int").write.json(f"{target.rstrip('/')}/{_BUCKET_FILE}")
    table = ensure_bucketed(spark, target, incoming.schema, fingerprint_col, n)
    batch = incoming.dropDuplicates([fingerprint_col])
    stored = spark.table(table).select(fingerprint_col)
    fresh = materialize(spark, batch.join(stored, fingerprint_col, "left_anti")
                        .select(*incoming.columns))
    added = fresh.count()
    fresh.write.insertInto(table)
    return added


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def land_raw(df: DataFrame, root: str, partition_by: Sequence[str]) -> None:
    """Lay rows out in folders by ``partition_by``, replacing only the folders written."""
    spark = df.sparkSession
    with session_conf(spark, PARTITIONED_WRITE_CONF):
        (_balanced(df, *partition_by).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(root))


# ------------------------------------------------------------------------ loaders

def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 100_000,
               properties: dict[str, str] | None = None, max_connections: int = 16) -> None:
    """Recreate ``table`` and insert all rows, each task sending batches of ``batch_size``.

    At most ``max_connections`` tasks write at once, so a large cluster does
    not open more connections than the database accepts.
    """
    (df.write.mode("overwrite").option("batchsize", str(batch_size))
       .option("numPartitions", str(max_connections))
       .jdbc(url, table, properties=properties or {}))


def _run_sql(spark: SparkSession, url: str, *statements: str) -> None:
    """Run statements on a database in one transaction."""
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    try:
        connection.setAutoCommit(False)
        for sql in statements:
            connection.createStatement().execute(sql)
        connection.commit()
    finally:
        connection.rollback()
        connection.close()


def has_table(spark: SparkSession, url: str, table: str) -> bool:
    """Whether the database at ``url`` has a table of this name."""
    try:
        spark.read.jdbc(url, f"(SELECT 1 AS n FROM {table} WHERE 1 = 0) t")
    except (Py4JJavaError, PySparkException):
        return False
    return True


def replace_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 100_000) -> None:
    """Replace a database table all at once.

    The rows go to a side table first, which then takes the table's name in one
    transaction. A stop at any point leaves the old table or the new one.
    """
    spark, side = df.sparkSession, f"{table}_incoming"
    write_jdbc(df, url, side, batch_size)
    rename = "RENAME TABLE {} TO {}" if url.startswith("jdbc:derby:") else "ALTER TABLE {} RENAME TO {}"
    drop = [f"DROP TABLE {table}"] if has_table(spark, url, table) else []
    _run_sql(spark, url, *drop, rename.format(side, table))


def read_jdbc(spark: SparkSession, url: str, table: str, key: str, tasks: int = 16) -> DataFrame:
    """Read a database table in several tasks, each a range of the number or date ``key``.

    Rows without a key belong to the first range.
    """
    reader = spark.read.option("preferTimestampNTZ", "true")
    quoted = f'"{key}"'
    low, high = reader.jdbc(url, f"(SELECT MIN({quoted}) AS low, MAX({quoted}) AS high FROM {table}) r").first()
    if low is None:
        return reader.jdbc(url, table)
    return reader.format("jdbc").options(url=url, dbtable=table, partitionColumn=quoted, lowerBound=str(low),
                                         upperBound=str(high), numPartitions=str(tasks)).load()


def _take_file(spark: SparkSession, path: str, schema: T.StructType | None) -> tuple[DataFrame | None, int]:
    """All rows of a file, copied to the shared folder, and their number; no frame if it can't be read."""
    count = Observation()
    try:
        df, _ = read_any(spark, path, schema, line_breaks=True)
        return materialize(spark, df.observe(count, F.count(F.lit(1)).alias("rows"))), count.get.get("rows", 0)
    except (Py4JJavaError, PySparkException):
        return None, 0


def load_file(spark: SparkSession, path: str, target: str, schema: T.StructType | None = None,
              url: str | None = None, batch_size: int = 100_000) -> dict:
    """Replace a table with the rows of one file, read by its suffix.

    ``target`` is a folder, or a table of the database at ``url``. The file is read
    whole before the target is touched: one that can't be read is reported as
    ``failed`` and leaves the target as it was. A CSV file takes its types from
    ``schema`` or, without one, from its values. Returns source name, format, rows
    loaded, seconds and status.
    """
    started = time.monotonic()
    rows, count = _take_file(spark, path, schema)
    if rows is not None and url:
        replace_jdbc(rows, url, target, batch_size)
    elif rows is not None:
        replace_table(rows, target)
    return {"source_name": path.rstrip("/").rsplit("/", 1)[-1],
            "file_format": "parquet" if path.lower().endswith(".parquet") else "csv",
            "rows_loaded": count, "seconds": time.monotonic() - started, "status": "failed" if rows is None else "ok"}
