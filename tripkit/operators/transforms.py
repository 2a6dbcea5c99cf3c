"""Projections, filters, unions, lookups, deduplication and top-k."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.functions.columns import ntz_literal

# Largest dimension, in rows, that a join may copy to every executor. The trip
# lookups (zones, payment codes) are a few hundred rows and never grow.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast only after checking its size.

    The count runs once on the small side. Above the limit the frame is
    returned unhinted, and Spark plans a shuffle join (adaptive execution
    still converts it at run time if the side turns out small).
    """
    return F.broadcast(df) if df.count() <= row_limit else df


def with_constants(df: DataFrame, **values) -> DataFrame:
    """Add literal columns; a value given as ``(None, "type")`` is a typed NULL."""
    cols = []
    for name, value in values.items():
        if isinstance(value, tuple) and value[0] is None:
            cols.append(F.lit(None).cast(value[1]).alias(name))
        else:
            cols.append(F.lit(value).alias(name))
    return df.select("*", *cols)


def decode(c: Column | str, mapping: Mapping, default) -> Column:
    """Searched CASE: each key maps to its value, anything else (and NULL) to ``default``."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for key, value in mapping.items():
        expr = F.when(col == key, F.lit(value)) if expr is None else expr.when(col == key, F.lit(value))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to its types; absent columns are NULL.

    Text that does not parse as the target type becomes NULL rather than failing.
    """
    present = set(df.columns)
    return df.select(*[(F.col(f.name).try_cast(f.dataType) if f.name in present
                        else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])


def require_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Keep rows where every named column is non-NULL (NaN is a value, not NULL)."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond) if cond is not None else df


def _ts_literal(value: str | dt.datetime) -> Column:
    return ntz_literal(value)


def in_window(df: DataFrame, ts: str, start, end, partition_date: str | None = None) -> DataFrame:
    """Keep ``start <= ts < end``.

    With ``partition_date`` (a date column the table is partitioned by) a
    matching predicate on it is added, so the scan prunes whole day folders.
    """
    lo, hi = _ts_literal(start), _ts_literal(end)
    out = df.where((F.col(ts) >= lo) & (F.col(ts) < hi))
    if partition_date:
        out = out.where((F.col(partition_date) >= F.to_date(lo))
                        & (F.col(partition_date) <= F.to_date(hi)))
    return out


def in_range(df: DataFrame, c: str, lo, hi) -> DataFrame:
    """Keep ``lo <= c <= hi`` (both ends closed); NULL never matches."""
    lo_c = _ts_literal(lo) if isinstance(lo, (str, dt.datetime)) else F.lit(lo)
    hi_c = _ts_literal(hi) if isinstance(hi, (str, dt.datetime)) else F.lit(hi)
    return df.where(F.col(c).between(lo_c, hi_c))


def union_tagged(frames: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Bag union of frames with equal columns, each tagged with its key."""
    out = None
    for tag, df in frames.items():
        tagged = df.withColumn(tag_col, F.lit(tag))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def _wider(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    numeric_order = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType(),
                     T.FloatType(), T.DoubleType()]
    if a in numeric_order and b in numeric_order:
        return numeric_order[max(numeric_order.index(a), numeric_order.index(b))]
    return T.StringType()


def union_drifting(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate by column name; a column a frame lacks is NULL there.

    Columns keep first-seen order. A column typed differently across frames
    is cast to the wider numeric type, or to text, before the union.
    """
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for df in frames:
        for field in df.schema.fields:
            if field.name not in types:
                order.append(field.name)
                types[field.name] = field.dataType
            else:
                types[field.name] = _wider(types[field.name], field.dataType)
    out = None
    for df in frames:
        present = set(df.columns)
        aligned = df.select(*[
            (F.col(c) if c in present else F.lit(None)).cast(types[c]).alias(c)
            for c in order])
        out = aligned if out is None else out.unionByName(aligned)
    return out


def keep_latest(df: DataFrame, keys: Sequence[str], order_col: str,
                tiebreak: Sequence[str] = ()) -> DataFrame:
    """Newest row per key; NULL key parts compare equal.

    ``row_number() ... = 1`` lets Spark insert a partial top-1 before the
    shuffle, so a key with many copies is cut down on the map side and never
    piles up in one task. ``tiebreak`` columns make the survivor deterministic
    among rows tied on ``order_col``.
    """
    order = [F.col(order_col).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, value_col: str,
           out_col: str, default: Column) -> DataFrame:
    """Attach ``dim.value_col`` by key, keeping every fact row.

    A NULL or unlisted key gets ``default``. The dimension is broadcast
    after a size check, so the fact is never shuffled for it.
    """
    d = dim.select(F.col(dim_key).alias("_lookup_key"), F.col(value_col).alias("_lookup_value"))
    joined = fact.join(bounded_broadcast(d), F.col(fact_key) == F.col("_lookup_key"), "left")
    return (joined.withColumn(out_col, F.coalesce(F.col("_lookup_value"), default))
                  .drop("_lookup_key", "_lookup_value"))


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Attach a dimension's columns by a shared key; the dimension is broadcast after a size check."""
    return fact.join(bounded_broadcast(dim), key, how)


def join_roles(fact: DataFrame, dim: DataFrame, dim_key: str,
               roles: Mapping[str, tuple[str, Mapping[str, str]]]) -> DataFrame:
    """Join one dimension several times, once per role, with inner joins.

    ``roles`` maps a fact key column to (role prefix, {dimension column: output
    name}). A fact row whose key is NULL or unknown in any role is dropped. The
    dimension is checked and broadcast once and reused by every role.
    """
    shared = bounded_broadcast(dim)
    out = fact
    for fact_key, (prefix, columns) in roles.items():
        key_alias = f"_{prefix}_{dim_key}"
        side = shared.select(F.col(dim_key).alias(key_alias),
                             *[F.col(src).alias(dst) for src, dst in columns.items()])
        out = out.join(side, F.col(fact_key) == F.col(key_alias), "inner").drop(key_alias)
    return out


def top_k(df: DataFrame, keys: Sequence[str], k: int, rank_col: str = "rank",
          measure: str = "trip_count") -> DataFrame:
    """The ``k`` groups with the most rows, ranked 1 upward; ties by key ascending.

    The count is a partial and final hash aggregate; only its small result is
    sorted.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(measure))
    w = Window.orderBy(F.col(measure).desc(), *[F.col(c).asc_nulls_first() for c in keys])
    ranked = counted.orderBy(F.col(measure).desc(), *[F.col(c).asc_nulls_first() for c in keys]).limit(k)
    return ranked.select(F.row_number().over(w).cast("int").alias(rank_col), *keys, measure)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows; ``n = 0`` keeps only the column list."""
    return df.limit(max(n, 0))
