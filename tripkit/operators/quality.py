"""Data-quality checks: they count failing rows and never remove any.

All checks of a table run as one aggregation pass, then unpivot into one row
per check: ``(table_name, column_name, check_name, observed, expected, passed)``.
NULL passes every check except ``not_null``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

CHECK_COLUMNS = ["table_name", "column_name", "check_name", "observed", "expected", "passed"]


@dataclass(frozen=True)
class Check:
    column: str | None
    name: str
    observed: Column          # aggregate expression giving the observed value
    expected: int = 0


def not_null(column: str) -> Check:
    return Check(column, "not_null", F.count_if(F.col(column).isNull()))


def positive(column: str) -> Check:
    return Check(column, "positive", F.count_if(F.col(column) <= 0))


def non_negative(column: str, name: str = "non_negative") -> Check:
    return Check(column, name, F.count_if(F.col(column) < 0))


def accepted_values(column: str, values: Sequence) -> Check:
    c = F.col(column)
    return Check(column, "accepted_values", F.count_if(c.isNotNull() & ~c.isin(list(values))))


def unique(column: str) -> Check:
    """Non-NULL values minus distinct non-NULL values."""
    return Check(column, "unique", F.count(column) - F.count_distinct(column))


def custom(name: str, observed: Column, expected: int = 0, column: str | None = None) -> Check:
    return Check(column, name, observed, expected)


def run_checks(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """Evaluate all checks in one pass over ``df``."""
    aggs = [c.observed.cast("bigint").alias(f"_c{i}") for i, c in enumerate(checks)]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(table_name).alias("table_name"),
                        F.lit(c.column).cast("string").alias("column_name"),
                        F.lit(c.name).alias("check_name"),
                        F.col(f"_c{i}").alias("observed"),
                        F.lit(c.expected).cast("bigint").alias("expected"))
               for i, c in enumerate(checks)]
    out = row.select(F.inline(F.array(*entries)))
    return out.withColumn("passed", F.col("observed") == F.col("expected")).select(*CHECK_COLUMNS)


def watch_checks(df: DataFrame, table_name: str,
                 checks: Sequence[Check]) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Count checks while ``df`` is written, instead of reading the stored rows again.

    Write the first result, then call the second one for the rows that
    :func:`run_checks` would give. ``unique`` can't be counted this way.
    """
    seen = Observation()
    watched = df.observe(seen, *[c.observed.cast("bigint").alias(f"_c{i}") for i, c in enumerate(checks)])

    def results() -> DataFrame:
        counts = seen.get
        # Spark may drop the counters together with an input that is empty.
        observed = [counts.get(f"_c{i}", 0) for i in range(len(checks))]
        return df.sparkSession.createDataFrame(
            [(table_name, c.column, c.name, n, c.expected, n == c.expected) for c, n in zip(checks, observed)],
            "table_name string, column_name string, check_name string, observed bigint, expected bigint, passed boolean")
    return watched, results


def union_checks(results: Sequence[DataFrame]) -> DataFrame:
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def repeated_keys(df: DataFrame, keys: Sequence[str], extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Primary-key check: every key held by two or more rows, with its copies.

    NULL key parts group together like any value. A partial aggregate before
    the shuffle collapses a hot key's rows on the map side.
    """
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"), *extra_aggs)
              .where(F.col("copies") > 1))
