"""Estimators: quantile ranks, least squares against numpy, forecast against brute force."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tripkit.operators.estimators import least_squares_2
from tripkit.plans import models
from tripkit.plans import star_schema as ss


def test_quantile_ranks_within_one_percent(spark, sf01):
    got = {r.pu_location_id: r for r in models.approx_zone_duration_quantiles(spark, sf01).collect()}
    durations = defaultdict(list)
    for r in ss.fct_trips(spark, sf01).where(F.col("trip_duration").isNotNull()).select(
            "pu_location_id", "trip_duration").collect():
        durations[r[0]].append(r[1])
    assert set(got) == set(durations)
    for zone, values in durations.items():
        values.sort()
        n = len(values)
        assert got[zone].trips == n
        for p, v in [(0.5, got[zone].p50_seconds), (0.9, got[zone].p90_seconds)]:
            target = math.ceil(p * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n or abs(lo - target) <= max(1, 0.01 * n)


def test_least_squares_matches_numpy(spark, sf001):
    fact = models.plausible_trips(ss.fct_trips(spark, sf001)).select(
        F.col("total_amount").cast("double").alias("y"), F.col("trip_distance").alias("x1"),
        (F.col("trip_duration") / 60.0).alias("x2"))
    rows = np.array([tuple(r) for r in fact.collect()], dtype=float)
    X = np.column_stack([np.ones(len(rows)), rows[:, 1], rows[:, 2]])
    beta, *_ = np.linalg.lstsq(X, rows[:, 0], rcond=None)
    resid = rows[:, 0] - X @ beta
    r2 = 1 - (resid @ resid) / ((rows[:, 0] - rows[:, 0].mean()) @ (rows[:, 0] - rows[:, 0].mean()))
    got = models.fare_linear_model(spark, sf001).first()
    assert got.rows_used == len(rows)
    assert np.allclose([got.intercept, got.per_mile, got.per_minute], beta, rtol=1e-6, atol=1e-6)
    assert math.isclose(got.r2, r2, rel_tol=1e-6)


def test_least_squares_exact_line(spark):
    df = spark.createDataFrame([(1.0 + 2 * a + 3 * b, float(a), float(b))
                                for a in range(5) for b in range(4) if (a * b) % 3 != 1],
                               "y double, x1 double, x2 double")
    r = least_squares_2(df, "y", "x1", "x2").first()
    assert np.allclose([r.intercept, r.per_mile, r.per_minute, r.r2], [1, 2, 3, 1])


def test_forecast_matches_brute_force(spark, sf01):
    fact = ss.fct_trips(spark, sf01)
    start = dt.datetime(2023, 6, 5)
    got = {(r.pu_location_id, r.forecast_hour): r.expected_pickups
           for r in models.demand_forecast(fact, start, weeks=2).collect()}
    want = defaultdict(float)
    for zone, ts in fact.select("pu_location_id", "pickup_datetime").collect():
        if ts is not None and start - dt.timedelta(weeks=2) <= ts < start:
            hours = int((ts - (start - dt.timedelta(weeks=2))).total_seconds() // 3600) % 168
            want[(zone, start + dt.timedelta(hours=hours))] += 0.5
    assert got == dict(want)


def test_fit_of_a_single_row_is_unknown(spark):
    from tripkit.operators.estimators import least_squares_2
    row = least_squares_2(spark.createDataFrame([(1.0, 2.0, 3.0)], "y double, a double, b double"), "y", "a", "b").first()
    assert (row.rows_used, row.intercept, row.per_mile, row.r2) == (1, None, None, None)
