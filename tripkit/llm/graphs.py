"""Stored intermediate tables and connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = f"{run_dir(spark, 'llm')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has integer columns ``a`` and ``b``. Returns ``node`` and
    ``component`` for each node with a link to another one. Edges are turned
    towards the smallest neighbour from both sides in turn until only stars
    remain, which takes a number of passes that grows with the logarithm of the
    longest chain. Minima aggregate before the shuffle and no neighbour list is
    ever gathered, so a node with very many links is no obstacle.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .where("high > low").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).select(
            F.col("high").alias("node"), F.least("high", "least").alias("least"))
        # Larger neighbours move to the node's smallest neighbour, or the node itself.
        large = (edges.join(least, edges.low == least.node)
                 .select("high", F.col("least").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        joined = large.join(least, "high")
        small = (joined.select("high", F.col("least").alias("low"))
                 .unionByName(joined.where("low > least").select(F.col("low").alias("high"),
                                                                 F.col("least").alias("low")))
                 .distinct())
        edges = stored(small, "links")
        lows = edges.select(F.col("low").alias("high")).distinct()
        moving = (edges.groupBy("high").count().where("count > 1").select("high")
                  .unionByName(edges.select("high").join(lows, "high", "left_semi")))
        if moving.isEmpty():
            break
    roots = edges.select(F.col("low").alias("high"), "low").distinct()
    return edges.unionByName(roots).toDF("node", "component")


def empty_links(spark: SparkSession) -> DataFrame:
    """A link table without rows."""
    return spark.createDataFrame([], "a long, b long")
