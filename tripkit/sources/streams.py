"""File streams over stored tables, processed in batches until nothing new is left."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripkit.sources.tables import table_path


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                name_glob: str | None = None, max_files: int | None = None,
                recursive: bool = False) -> DataFrame:
    """Stream the Parquet files of ``folder`` with a fixed schema (never inferred per file)."""
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, table: str, schema: T.StructType,
                 source: str | None = None, max_files: int | None = None) -> DataFrame:
    """The table's file or folder of files in ``root``, or every Parquet file under ``source`` when given."""
    if source:
        return file_stream(spark, source, schema, "*.parquet", max_files, recursive=True)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, table))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return file_stream(spark, table_path(root, table), schema, "*.parquet", max_files, recursive=True)
    return file_stream(spark, root, schema, f"{table}.parquet", max_files)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process everything that has arrived, in micro-batches, then stop."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
