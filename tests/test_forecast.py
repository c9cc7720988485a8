"""Forecast routing by bucket count, and Holt-Winters recovering a known seasonal series."""

import datetime as dt
import math

import numpy as np

from lotflow.operators import forecast as FC


def _month(i):
    y, m = divmod(i, 12)
    return dt.date(2023 + y, m + 1, 15)


def test_routes_by_bucket_count(spark):
    rows = [("none", None, 5.0), ("one", _month(0), 7.9)]
    rows += [("two", _month(i), 10.0 * (i + 1)) for i in range(2)]
    rows += [("three", _month(i), 10.0 * (i + 1)) for i in range(3)]
    rows += [("four", _month(i), 10.0 + i) for i in range(4)]
    rows += [("many", _month(i), 100.0 + i) for i in range(24)]
    rows += [("falling", _month(i), 30.0 - 20.0 * i) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, d date, v double")
    out = FC.forecast(df, ["k"], "d", "v", 3, "M").collect()
    by = {}
    for r in out:
        by.setdefault(r.k, []).append(r)
    assert {k: {r.method for r in v} for k, v in by.items()} == {
        "none": {"Insufficient Data"}, "one": {"Next Period"}, "two": {"Linear Trend"},
        "three": {"Linear Trend"}, "four": {"Holt-Winters"}, "many": {"Holt-Winters"}, "falling": {"Linear Trend"}}
    assert [r.qty for r in by["one"]] == [7] and by["one"][0].period == dt.date(2023, 2, 28)
    assert sorted(r.qty for r in by["two"]) == [30, 40, 50]
    assert all(r.qty == 0 for r in by["falling"])  # a line that falls below zero is clamped


def test_holt_winters_recovers_a_seasonal_series():
    season = [10 * math.sin(2 * math.pi * i / 12) for i in range(12)]
    y = np.array([200 + 3 * t + season[t % 12] for t in range(36)])
    fc = FC.holt_winters_values(y, 3)
    truth = np.array([200 + 3 * t + season[t % 12] for t in range(36, 39)])
    assert fc is not None and np.all(np.abs(fc - truth) / truth < 0.05)


def test_holt_winters_all_zero_and_short():
    assert np.allclose(FC.holt_winters_values(np.zeros(8), 3), 0)
    assert FC.holt_winters_values(np.array([1.0, 2.0, 3.0]), 3) is None


def test_resample_keeps_totals(spark):
    rows = [("a", dt.date(2024, 1, 3) + dt.timedelta(days=17 * i), float(i)) for i in range(30)]
    df = spark.createDataFrame(rows, "k string, d date, v double")
    for freq in ("D", "W", "M"):
        s = FC.resample(df, ["k"], "d", "v", freq)
        assert s.agg({"qty": "sum"}).collect()[0][0] == sum(r[2] for r in rows)
        idx = [r.idx for r in s.orderBy("period").collect()]
        assert idx == list(range(len(idx)))


def test_runs_give_the_forecast_of_all_buckets():
    draw = np.random.default_rng(8)
    for n, share, level in [(5, 1.0, False), (9, 0.5, True), (40, 0.3, False), (300, 0.05, False), (700, 0.02, True), (60, 1.0, False)]:
        idx = np.unique(np.append(0, draw.integers(0, n, int(n * share))))
        series = FC.Runs(n, draw.permutation(idx), draw.integers(1, 90, len(idx)).astype(float), level)
        y = series.dense()
        assert len(y) == n and (level or np.count_nonzero(y) == len(idx))
        assert np.allclose(FC.holt_winters_runs(series, 5), FC.holt_winters_values(y, 5), rtol=1e-6, atol=1e-6)
        assert np.allclose(series.line(3), np.polyval(np.polyfit(np.arange(n), y, 1), n + np.arange(3)), atol=1e-6)


def test_a_mistyped_year_is_cheap_and_leaves_a_long_gap(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(60)] + [dt.date(9999, 12, 1)]
    df = spark.createDataFrame([("a", d, 50.0) for d in days] + [("b", d, 50.0) for d in days[:60]], "k string, d date, v double")
    got = {(r.k, r.h): r for r in FC.forecast(df, ["k"], "d", "v", 2, "D").collect()}
    assert got["a", 1].buckets == (days[-1] - days[0]).days + 1 and {r.method for r in got.values()} == {"Holt-Winters"}
    assert got["b", 1].qty == 50 and got["a", 2].qty < 50  # one sale after thousands of years without any
    kept = FC.forecast(df, ["k"], "d", "v", 2, "D", level=True).collect()
    assert {r.qty for r in kept} <= {49, 50}
