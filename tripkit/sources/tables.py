"""Named Parquet tables under a root folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.schemas import DECLARED
from tripkit.session import session_conf


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """Scan ``<root>/<name>.parquet``; filters and projections reach the scan.

    Tables with a declared layout are read with it, so no file footers are
    opened to infer a schema when the plan is built (on many files that
    listing-time work grows with the table). ``declared=False`` reads the
    stored schema instead.
    """
    schema = DECLARED.get(name) if declared else None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


# Only the newer file source answers aggregates from file footers.
_FOOTERS = {"spark.sql.sources.useV1SourceList": "", "spark.sql.parquet.aggregatePushdown": "true"}


def count_tables(spark: SparkSession, root: str, names: Sequence[str]) -> DataFrame:
    """Count the rows of stored tables from the footers of their files; no data page is read.

    All tables are counted in one job. Returns table_name and row_count.
    """
    with session_conf(spark, _FOOTERS):
        counts = [spark.read.parquet(table_path(root, name)).agg(F.count("*").alias("row_count"))
                  .select(F.lit(name).alias("table_name"), "row_count") for name in names]
        rows = reduce(DataFrame.unionByName, counts).collect()
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
