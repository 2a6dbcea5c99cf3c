"""Estimators computed as distributed aggregates: quantile sketches, least
squares from moments, and seasonal demand profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     probabilities: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Per group, the exact row count and approximate quantiles of ``value``.

    Greenwald-Khanna sketches are built per task and merged, so memory per
    group is bounded however many rows the group holds. The rank error is at
    most ``1 / accuracy`` of the group's rows; every result is a value that
    occurs in the group.
    """
    present = df.where(F.col(value).isNotNull())
    probs = list(probabilities.values())
    q = F.percentile_approx(value, probs, accuracy)
    agg = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), q.alias("_q"))
    return agg.select(*keys, F.col("_n").alias("trips"),
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(probabilities)])


def least_squares_2(df: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    """Ordinary least squares ``y ~ b0 + b1 x1 + b2 x2`` in one aggregation.

    Uses population variances and covariances, which Spark accumulates with
    numerically stable merges across tasks; the 2x2 normal equations are then
    solved in closed form. One output row: intercept, the two slopes, rows
    used and the coefficient of determination. Rows that fix no plane (a single
    one, or all on a line) give NULL coefficients.
    """
    rows = df.where(F.col(y).isNotNull() & F.col(x1).isNotNull() & F.col(x2).isNotNull())
    m = rows.agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("my"), F.avg(x1).alias("m1"),
        F.avg(x2).alias("m2"), F.var_pop(x1).alias("s11"), F.var_pop(x2).alias("s22"),
        F.covar_pop(x1, x2).alias("s12"), F.covar_pop(x1, y).alias("s1y"),
        F.covar_pop(x2, y).alias("s2y"), F.var_pop(y).alias("syy"))
    det: Column = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    b1 = F.try_divide(F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y"), det)
    b2 = F.try_divide(F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y"), det)
    fitted = m.select("*", b1.alias("b1"), b2.alias("b2"))
    return fitted.select(
        (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")).alias("intercept"),
        F.col("b1").alias("per_mile"), F.col("b2").alias("per_minute"),
        F.col("n").cast("bigint").alias("rows_used"),
        F.try_divide(F.col("b1") * F.col("s1y") + F.col("b2") * F.col("s2y"), F.col("syy")).alias("r2"))
