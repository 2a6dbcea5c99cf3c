"""File and catalog readers: CSV (inferred or typed by name), Parquet, by
suffix, seeds, named tables and inline rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.functions.columns import whole_number
from tripkit.session import session_conf


# Standard quoting: a quote inside quotes is doubled. Spark reads "" as NULL unless
# empty text has a mark of its own, which is turned back afterwards.
_EMPTY = "\x01"
_CSV = {"header": True, "enforceSchema": False, "escape": '"', "emptyValue": _EMPTY}


def first_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """The header line (``value``) of every text file, with the file's address (``path``).

    It is found in the task that reads the file's start.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("at"))

    def first(batches):
        seen = set()
        for batch in batches:
            paths = batch.column("path").to_pylist()
            new = [i for i, p in enumerate(paths) if p not in seen and not seen.add(p)]
            if new:
                yield batch.select(["value", "path"]).take(new)
    return lines.where("at = 0").drop("at").mapInArrow(first, "value string, path string")


# No two files, or pieces of a large one, are read by the same task.
_FILES_APART = {"spark.sql.files.openCostInBytes": "64t", "spark.sql.files.maxPartitionNum": str(2**31 - 1)}


def header_layouts(spark: SparkSession, path: str | Sequence[str]) -> list[list[str]]:
    """The CSV files of ``path`` grouped by equal header lines.

    Spark names the columns of a scan after one file's header, so files that
    order columns differently must not share a scan. Only one row per file is returned:
    the first of the task that reads the file's start.
    """
    row_in_task = F.monotonically_increasing_id() % (1 << 33)
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("path"),
                                         F.col("_metadata.file_block_start").alias("at"), row_in_task.alias("row"))
    with session_conf(spark, _FILES_APART):
        headers = lines.where("row = 0 and at = 0").collect()
    layouts: dict[str, list[str]] = {}
    jvm = spark.sparkContext._jvm
    for row in headers:
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row.path)).toString()
        layouts.setdefault(row.value.strip().lower(), []).append(file)
    return [sorted(files) for _, files in sorted(layouts.items())]


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None = None,
             line_breaks: bool = False) -> DataFrame:
    """Header CSV; the codec follows the file suffix (``.csv.gz`` is gzip).

    Without ``schema`` the types are inferred over the whole input; times get no zone. With
    one, every column is read as text by its header name and then cast, so files
    that order columns differently bind correctly and ``1.0`` in an integer
    column becomes 1 rather than NULL. An empty field is NULL, ``""`` an empty text.
    Values may hold line breaks if ``line_breaks`` is set, at the price that no file
    is split. Gzip files never are; convert them to Parquet once before repeated scans.
    """
    layouts = header_layouts(spark, path)
    if len(layouts) > 1:
        parts = [_read_layout(spark, files, schema, line_breaks) for files in layouts]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return _read_layout(spark, path, schema, line_breaks)


def _read_layout(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None,
                 line_breaks: bool) -> DataFrame:
    """CSV files that share one header."""
    if schema is None:
        with session_conf(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}):
            df = spark.read.options(**_CSV, multiLine=line_breaks, inferSchema=True).csv(path)
        return df.select(*[_text(F.col(f"`{f.name}`")).alias(f.name) if f.dataType == T.StringType() else F.col(f"`{f.name}`")
                           for f in df.schema.fields])
    text = spark.read.options(**_CSV, multiLine=line_breaks).csv(path)
    present = {c.lower(): c for c in text.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        value = _text(F.col(f"`{src}`")) if src else F.lit(None).cast("string")
        cols.append(cast_text(value, field.dataType).alias(field.name))
    return text.select(*cols)


def _text(value: Column) -> Column:
    return F.when(value == _EMPTY, "").otherwise(value)


def cast_text(value: Column, dtype: T.DataType) -> Column:
    """Text to ``dtype``, NULL where it is none. Whole numbers may be written as ``2.0``."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return whole_number(value).try_cast(dtype)
    return value.try_cast(dtype)


def read_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def read_any(spark: SparkSession, path: str, schema: T.StructType | None = None,
             line_breaks: bool = False) -> tuple[DataFrame, str]:
    """Parquet when the name ends in ``.parquet``, otherwise CSV with a header."""
    if path.lower().endswith(".parquet"):
        return read_parquet(spark, path), "parquet"
    return read_csv(spark, path, schema, line_breaks), "csv"


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A small lookup CSV with a fixed schema.

    NULL (an empty field), empty text (``""``) and texts such as ``NA`` stay apart.
    """
    return read_csv(spark, path, schema, line_breaks=True)


def table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def values(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType | str) -> DataFrame:
    """An inline relation, NULLs included."""
    return spark.createDataFrame(list(rows), schema)
