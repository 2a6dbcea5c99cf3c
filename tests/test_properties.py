"""Laws: adjacent window replacements compose, replays change nothing, roll-ups add up."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import rows_equal, spark_rows
from tripkit.operators import sinks
from tripkit.plans import daily
from tripkit.plans import star_schema as ss

BASE = dt.datetime(2022, 1, 1)


def _rows(spark, hours):
    return spark.createDataFrame(
        [(i, BASE + dt.timedelta(hours=h)) for i, h in enumerate(hours)],
        "id long, ts timestamp_ntz").withColumn("pickup_date", F.to_date("ts"))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(target=st.lists(st.integers(0, 120), max_size=12),
       incoming=st.lists(st.integers(0, 120), max_size=12),
       cut=st.integers(13, 107))
def test_adjacent_windows_equal_one(spark, target, incoming, cut):
    import tempfile
    start, mid, end = BASE + dt.timedelta(hours=12), BASE + dt.timedelta(hours=cut), \
        BASE + dt.timedelta(hours=108)
    schema = _rows(spark, []).schema
    results = []
    for windows in ([(start, end)], [(start, mid), (mid, end)]):
        folder = tempfile.mkdtemp(prefix="tripkit-prop-")
        table = sinks.ensure_partitioned(spark, f"{folder}/t", schema, "pickup_date")
        if target:
            sinks.insert_partitions(spark, _rows(spark, target), table, "pickup_date", overwrite=False)
        new = _rows(spark, incoming).withColumn("id", F.col("id") + 1000)
        for lo, hi in windows:
            sinks.replace_window(spark, new, table, "ts", lo, hi)
        results.append(spark_rows(spark.table(table)))
    rows_equal(results[1], results[0])
    kept = sorted(r[0] for r in results[0])
    want = sorted([i for i, h in enumerate(target) if not (12 <= h < 108)]
                  + [1000 + i for i, h in enumerate(incoming) if 12 <= h < 108])
    assert kept == want


def test_replaying_a_month_changes_nothing(spark, sf001, scratch):
    loc = f"{scratch}/staging"
    first = spark_rows(daily.monthly_backfill_replay(spark, sf001, location=loc))
    table = daily.ensure_staging_table(spark, loc)
    landing = spark.read.parquet(f"{sf001}/landing_trips.parquet")
    daily.replace_staging_window(spark, daily.stage_window(landing, "2022-03-01 00:00:00", "2022-04-01 00:00:00"), table,
                                 "2022-03-01 00:00:00", "2022-04-01 00:00:00")
    rows_equal(spark_rows(spark.table(table).select(*daily.STAGED_COLUMNS)), first)


def test_monthly_counts_add_up_to_fact(spark, sf001):
    fact = ss.fct_trips(spark, sf001)
    total = ss.monthly_zone_revenue(spark, sf001).agg(F.sum("total_monthly_trips")).first()[0]
    assert total == fact.count()


@given(st.from_regex(r"[a-z][a-z0-9]{0,6}(_[a-z0-9]{1,6}){0,3}", fullmatch=True))
def test_snake_case_keeps_snake_names(name):
    from tripkit.functions.columns import snake_case
    assert snake_case(name) == name


@given(st.from_regex(r"[A-Za-z][A-Za-z0-9_]{0,15}", fullmatch=True))
def test_snake_case_is_idempotent_and_lower(name):
    from tripkit.functions.columns import snake_case
    once = snake_case(name)
    assert once == once.lower() and snake_case(once) == once


@given(st.integers(2000, 2090), st.integers(1, 12), st.integers(0, 40))
def test_month_windows_tile_the_span(year, month, extra):
    from tripkit.plans.loading import month_bounds, months_between
    first = f"{year:04d}-{month:02d}"
    y, m = year + (month - 1 + extra) // 12, (month - 1 + extra) % 12 + 1
    last = f"{y:04d}-{m:02d}"
    months = months_between(first, last)
    assert len(months) == extra + 1
    windows = [month_bounds(x) for x in months]
    assert all(a[1] == b[0] for a, b in zip(windows, windows[1:]))
    assert all(w[0].day == 1 and w[0] < w[1] for w in windows)
