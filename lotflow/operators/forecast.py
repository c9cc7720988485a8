"""Time-series forecasting for every keyed series at once.

* `resample` sums a keyed quantity into day / week-ending-Sunday / month-end buckets and fills
  every gap with 0 between a series' first and last bucket (the grid is generated per series
  from its first bucket and bucket count, so its size is bounded by the calendar span).
* `trend_forecast` is ordinary least squares on the bucket index with Spark's native
  `regr_slope` / `regr_intercept` - no Python.
* `holt_winters` fits a damped additive-trend, additive-season model per series. The fit is a
  small numeric search, so it runs in `mapInPandas`: each Arrow batch carries many whole series
  (one row each, a bounded array of bucket values) and the parameter grid is vectorised with
  NumPy across all candidates at once.
* `forecast` routes each series by bucket count: none, one value, straight line, smoothing.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark import cloudpickle

# Forecast method labels.
INSUFFICIENT = "Insufficient Data"
NEXT_PERIOD = "Next Period"
LINEAR = "Linear Trend"
HOLT_WINTERS = "Holt-Winters"
MEAN = "Estimated Next"

# What to do with stock for each demand trend.
TREND_ADVICE = {"Increasing": "Order more", "Decreasing": "Order less", "Stable": "Order as before"}


def bucket_end(d: Column, freq: str) -> Column:
    if freq == "M":
        return F.last_day(d)
    if freq == "W":
        return F.next_day(F.date_sub(d, 1), "Sun")
    if freq == "D":
        return d
    raise ValueError(f"freq must be 'M', 'W' or 'D', not {freq!r}")


def shift_period(last: Column, steps: Column, freq: str) -> Column:
    """The bucket end `steps` buckets after `last`."""
    if freq == "M":
        return F.last_day(F.add_months(last, steps))
    if freq == "W":
        return F.date_add(last, steps * 7)
    return F.date_add(last, steps)


def _bucket_count(first: Column, last: Column, freq: str) -> Column:
    if freq == "M":
        return F.round(F.months_between(last, first)).cast("int") + 1
    if freq == "W":
        return (F.datediff(last, first) / 7).cast("int") + 1
    return F.datediff(last, first) + 1


def _bucket_index(period: Column, first: Column, freq: str) -> Column:
    if freq == "M":
        return F.round(F.months_between(period, first)).cast("int")
    if freq == "W":
        return (F.datediff(period, first) / 7).cast("int")
    return F.datediff(period, first)


def _bucket_sums(df: DataFrame, keys: list[str], date_col: str, value_col: str, freq: str, keep_empty: bool = False) -> DataFrame:
    """Sums per series and bucket. With `keep_empty`, rows without date or value give a null period."""
    rows = df
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    usable = F.col(date_col).isNotNull() & F.col(value_col).isNotNull()
    if not keep_empty:
        rows = rows.where(usable)
    return rows.groupBy(*keys, F.when(usable, bucket_end(F.col(date_col), freq)).alias("period")).agg(F.sum(value_col).alias("qty"))


def sparse_series(df: DataFrame, keys: list[str], date_col: str, value_col: str, freq: str = "M", keep_empty: bool = False) -> DataFrame:
    """Per series: first and last bucket end, bucket count `n`, and its non-empty buckets as
    parallel arrays `idx` (bucket index from 0) and `vals` (summed value).

    Values are summed per (series, bucket) with partial aggregation; each series then holds
    only its non-empty buckets, bounded by its calendar span. Empty buckets are implied zeros.
    With `keep_empty`, a series without any bucket has a null `n` and empty arrays.
    """
    sums = _bucket_sums(df, keys, date_col, value_col, freq, keep_empty)
    per = sums.groupBy(*keys).agg(F.min("period").alias("first"), F.max("period").alias("last"),
                                  F.collect_list(F.when(F.col("period").isNotNull(), F.struct("period", "qty"))).alias("entries"))
    return per.select(
        *keys, "first", "last", _bucket_count(F.col("first"), F.col("last"), freq).alias("n"),
        F.transform("entries", lambda e: _bucket_index(e["period"], F.col("first"), freq)).alias("idx"),
        F.transform("entries", lambda e: e["qty"]).alias("vals"))


def resample(df: DataFrame, keys: list[str], date_col: str, value_col: str, freq: str = "M") -> DataFrame:
    """(keys, period, idx, qty): gap-free bucket sums per series; rows missing date or value drop."""
    sums = _bucket_sums(df, keys, date_col, value_col, freq)
    span = sums.groupBy(*keys).agg(F.min("period").alias("first"), F.max("period").alias("last"))
    n = _bucket_count(F.col("first"), F.col("last"), freq)
    grid = span.select(*keys, "first", F.explode(F.sequence(F.lit(0), n - 1)).alias("idx"))
    grid = grid.select(*keys, shift_period(F.col("first"), F.col("idx"), freq).alias("period"), F.col("idx").cast("int"))
    return (grid.join(sums, [*keys, "period"], "left")
            .select(*keys, "period", "idx", F.coalesce("qty", F.lit(0.0)).alias("qty")))


def trend_forecast(series: DataFrame, keys: list[str], periods: int = 3, freq: str = "M",
                   min_buckets: int = 2) -> DataFrame:
    """OLS line y = a + b * idx per series; qty = max(0, trunc(a + b * (n - 1 + h)))."""
    fit = series.groupBy(*keys).agg(
        F.count("*").alias("n"), F.regr_intercept("qty", "idx").alias("a"),
        F.regr_slope("qty", "idx").alias("b"), F.max("period").alias("last"))
    fit = fit.where(F.col("n") >= min_buckets)
    rows = fit.select(*keys, "n", "a", "b", "last", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("h"))
    pred = F.col("a") + F.col("b") * (F.col("n") - 1 + F.col("h"))
    return rows.select(*keys, F.col("h").cast("int").alias("h"), shift_period(F.col("last"), F.col("h"), freq).alias("period"),
                       F.greatest(pred.cast("long"), F.lit(0)).alias("qty"))


def backtest(series: DataFrame, key: str) -> DataFrame:
    """Mean errors of one-step forecasts per series: a straight line, and the last value repeated.

    `series` is the output of `resample`. Each bucket from the third on is forecast from running
    sums over the buckets before it, so later values never count.
    """
    past = Window.partitionBy(key).orderBy("idx").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda value: F.sum(value).over(past)
    x, y, n = F.col("idx").cast("double"), F.col("qty"), F.col("idx")
    rows = series.select(key, "idx", "qty", total(x).alias("sx"), total(y).alias("sy"), total(x * y).alias("sxy"), total(x * x).alias("sxx"),
                         F.lag("qty").over(Window.partitionBy(key).orderBy("idx")).alias("last")).where("idx >= 2")
    slope = (n * F.col("sxy") - F.col("sx") * F.col("sy")) / (n * F.col("sxx") - F.col("sx") * F.col("sx"))
    line = F.greatest((F.col("sy") - slope * F.col("sx")) / n + slope * n, F.lit(0.0))
    return rows.groupBy(key).agg(F.count("*").alias("months"), F.round(F.avg(F.abs(line - y)), 6).alias("trend_mae"),
                                 F.round(F.avg(F.abs(F.col("last") - y)), 6).alias("naive_mae"))


# --------------------------------------------------------------------------- Holt-Winters

# Candidate smoothing parameters: level, trend, season and trend damping.
_ALPHAS = np.array([0.1, 0.3, 0.5, 0.8])
_BETAS = np.array([0.02, 0.1, 0.3])
_GAMMAS = np.array([0.05, 0.2, 0.5])
_PHIS = np.array([0.8, 0.9, 0.98])
_GRID = [g.ravel() for g in np.meshgrid(_ALPHAS, _BETAS, _GAMMAS, _PHIS, indexing="ij")]
_MAX_SEASON = 12
_CHUNK = 256  # series fitted together in one set of array operations


def holt_winters_batch(ys: list[np.ndarray], horizon: int) -> list[np.ndarray | None]:
    """Damped additive-trend, additive-season forecasts for many series at once.

    Season length per series is min(n // 2, 12). Smoothing parameters come from a fixed grid
    searched for the least one-step-ahead squared error (first best on ties). Series are
    grouped by season length and sorted by length, and each chunk shares one
    (season x series x grid) state array; a shorter series keeps its state frozen after its
    last value. A series shorter than 4 values, or whose fit is not finite, gives None.
    """
    out: list[np.ndarray | None] = [None] * len(ys)
    lengths = [len(y) for y in ys]
    todo = sorted((i for i, n in enumerate(lengths) if n >= 4),
                  key=lambda i: (min(lengths[i] // 2, _MAX_SEASON), lengths[i]))
    start = 0
    while start < len(todo):
        m = min(lengths[todo[start]] // 2, _MAX_SEASON)
        stop = start
        while stop < len(todo) and stop - start < _CHUNK and min(lengths[todo[stop]] // 2, _MAX_SEASON) == m:
            stop += 1
        idx = todo[start:stop]
        for i, vals in zip(idx, _fit_chunk([np.asarray(ys[i], dtype=float) for i in idx], m, horizon)):
            out[i] = vals
        start = stop
    return out


def _initial_state(y: np.ndarray, m: int) -> tuple[float, float, np.ndarray]:
    """Level, trend and season before the first value, from the first two seasons."""
    first, mid = y[:m].mean(), (m - 1) / 2
    trend = (y[m:2 * m].mean() - first) / m if len(y) >= 2 * m else 0.0
    # The first season's mean sits at its middle: de-trend its values for the seasonal
    # start and step the level back to just before the first observation.
    return first - trend * (mid + 1), trend, y[:m] - (first + trend * (np.arange(m) - mid))


def _fit_chunk(ys: list[np.ndarray], m: int, horizon: int) -> list[np.ndarray | None]:
    """Forecasts of series with the same season length, which are sorted by length."""
    a, b_, g, p = _GRID
    S, N = len(ys), max(len(y) for y in ys)
    n = np.array([len(y) for y in ys])
    Y = np.zeros((S, N))
    level0, trend0 = np.zeros(S), np.zeros(S)
    season0 = np.zeros((m, S))
    for i, y in enumerate(ys):
        Y[i, :n[i]] = y
        level0[i], trend0[i], season0[:, i] = _initial_state(y, m)
    G = a.size
    level = np.repeat(level0[:, None], G, axis=1)
    trend = np.repeat(trend0[:, None], G, axis=1)
    season = np.repeat(season0[:, :, None], G, axis=2)
    sse = np.zeros((S, G))
    one_a, one_b, one_g = 1 - a, 1 - b_, 1 - g
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(N):
            live = slice(int(np.searchsorted(n, t, side="right")), S)  # shorter series come first and keep their state
            s = season[t % m, live]
            yt = Y[live, t][:, None]
            damped = level[live] + p * trend[live]
            err = yt - damped - s
            sse[live] += err * err
            new_level = a * (yt - s) + one_a * damped
            trend[live] = b_ * (new_level - level[live]) + one_b * p * trend[live]
            season[t % m, live] = g * (yt - new_level) + one_g * s
            level[live] = new_level
        results = []
        for i in range(S):
            row = np.where(np.isfinite(sse[i]), sse[i], np.inf)
            if not np.isfinite(row).any():
                results.append(None)
                continue
            k = int(np.argmin(row))
            damp = np.cumsum(p[k] ** np.arange(1, horizon + 1))
            fc = level[i, k] + damp * trend[i, k] + season[(n[i] + np.arange(horizon)) % m, i, k]
            results.append(fc if np.isfinite(fc).all() else None)
    return results


def holt_winters_values(y: np.ndarray, horizon: int) -> np.ndarray | None:
    """Holt-Winters forecast of one series (see `holt_winters_batch`)."""
    return holt_winters_batch([np.asarray(y, dtype=float)], horizon)[0]


class Runs:
    """A series of `n` buckets as runs of equal values, however long its gaps are.

    Gaps are zero, or keep the last value if the series is a `level`.
    """

    def __init__(self, n: int, idx: np.ndarray, vals: np.ndarray, level: bool):
        if not level:
            idx, vals = np.concatenate([idx, idx + 1]), np.concatenate([vals, np.zeros(len(vals))])
            # where a bucket follows directly on another, its own value comes last and counts
            order = np.lexsort((np.arange(len(idx)) < len(idx) // 2, idx))
        else:
            order = np.argsort(idx)
        starts = idx[order]
        lengths = np.diff(np.append(starts, n))
        self.n, self.starts, self.lengths, self.values = n, starts[lengths > 0], lengths[lengths > 0], vals[order][lengths > 0]

    def dense(self, n: int | None = None) -> np.ndarray:
        """The values of all buckets, or of the first `n`."""
        n = self.n if n is None else min(n, self.n)
        return np.repeat(self.values, np.minimum(self.lengths, n))[:n]

    def line(self, horizon: int) -> np.ndarray | None:
        """Least-squares line on the bucket index, in closed form."""
        if self.n < 2:
            return None
        mid = (self.n - 1) / 2
        mean = float(np.dot(self.values, self.lengths)) / self.n
        places = self.starts + (self.lengths - 1) / 2 - mid
        slope = float(np.dot((self.values - mean) * self.lengths, places)) / (self.n * (self.n**2 - 1) / 12)
        out = mean + slope * (mid + np.arange(1, horizon + 1))
        return out if np.isfinite(out).all() else None


_LEAPS: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}


def _leaps(m: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For 2**k steps at a constant value: the new state, and the squared errors, of any state.

    A state holds level, trend, the seasons from the next one on, and the value. A step is linear
    in it, so steps multiply as matrices and their squared errors add up as quadratic forms.
    """
    if (m, k) in _LEAPS:
        return _LEAPS[m, k]
    if k:
        step, errors = _leaps(m, k - 1)
        _LEAPS[m, k] = step @ step, errors + step.transpose(0, 2, 1) @ errors @ step
        return _LEAPS[m, k]
    a, b, g, p = (x[:, None] for x in _GRID)
    level, trend, season, *rest, value = np.eye(m + 3)[:, None, :]
    damped = level + p * trend
    error = value - damped - season
    new_level = a * (value - season) + (1 - a) * damped
    new_trend = b * (new_level - level) + (1 - b) * p * trend
    new_season = g * (value - new_level) + (1 - g) * season
    rows = [new_level, new_trend, *rest, new_season, value]
    step = np.stack([np.broadcast_to(row, new_level.shape) for row in rows], axis=1)
    _LEAPS[m, k] = step, error[:, :, None] * error[:, None, :]
    return _LEAPS[m, k]


def holt_winters_runs(series: Runs, horizon: int) -> np.ndarray | None:
    """The forecast that `holt_winters_batch` gives, at a cost that grows with the number of runs."""
    m = min(series.n // 2, _MAX_SEASON)
    level, trend, season = _initial_state(series.dense(2 * m), m)
    state = np.tile(np.concatenate([[level, trend], season, [0.0]]), (len(_GRID[0]), 1))
    sse = np.zeros(len(state))
    with np.errstate(over="ignore", invalid="ignore"):
        for length, value in zip(series.lengths.tolist(), series.values):
            state[:, -1] = value
            for k in range(length.bit_length()):
                if length >> k & 1:
                    step, errors = _leaps(m, k)
                    sse += np.einsum("gi,gij,gj->g", state, errors, state)
                    state = np.einsum("gij,gj->gi", step, state)
        sse[~np.isfinite(sse)] = np.inf
        best = int(np.argmin(sse))
        damp = np.cumsum(_GRID[3][best] ** np.arange(1, horizon + 1))
        out = state[best, 0] + damp * state[best, 1] + state[best, 2 + np.arange(horizon) % m]
    return out if np.isfinite(sse[best]) and np.isfinite(out).all() else None


def _route(series: Runs, horizon: int, smooth: np.ndarray | None) -> tuple[np.ndarray, str]:
    """Forecast values and method for one series (smoothing result precomputed)."""
    if series.n == 1:
        return series.values[:1], NEXT_PERIOD
    if series.n >= 4 and smooth is not None:
        return smooth, HOLT_WINTERS
    line = series.line(horizon)
    if line is not None:
        return line, LINEAR
    return np.full(horizon, np.dot(series.values, series.lengths) / series.n), MEAN


# Series with more buckets are fitted run by run, others many at a time. Both give the same forecast.
_LONG = 4096


def _fit_batches(keys: list[str], horizon: int, level: bool = False):
    def fit(batches):
        for pdf in batches:
            series = [Runs(int(n), np.asarray(idx, dtype=int), np.asarray(vals, dtype=float), level) if len(idx) else None
                      for n, idx, vals in zip(pdf["n"], pdf["idx"], pdf["vals"])]
            short = [i for i, s in enumerate(series) if s and s.n <= _LONG]
            smoothed = dict(zip(short, holt_winters_batch([series[i].dense() for i in short], horizon)))
            out = {k: [] for k in keys}
            out.update(last=[], h=[], qty=[], method=[], buckets=[])
            for r, s in enumerate(series):
                if s is None:
                    vals, method = np.zeros(1), INSUFFICIENT
                else:
                    vals, method = _route(s, horizon, smoothed[r] if r in smoothed else holt_winters_runs(s, horizon))
                for h, v in enumerate(vals, start=1):
                    for k in keys:
                        out[k].append(pdf[k].iat[r])
                    out["last"].append(pdf["last"].iat[r])
                    out["h"].append(h)
                    out["qty"].append(max(0, int(v)) if method != NEXT_PERIOD else int(v))
                    out["method"].append(method)
                    out["buckets"].append(s.n if s else 0)
            yield pd.DataFrame(out)
    return fit


def _fit(sparse: DataFrame, keys: list[str], periods: int, freq: str, level: bool = False) -> DataFrame:
    schema = ", ".join([f"{k} string" for k in keys]
                       + ["last date", "h int", "qty long", "method string", "buckets int"])
    # A stated number of tasks: the series table is small next to the rows it summarises, and
    # adaptive coalescing would otherwise pack the fitting into one task.
    spark = sparse.sparkSession
    tasks = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    fitted = (sparse.select(*keys, "last", "n", "idx", "vals").repartition(tasks, *keys)
              .mapInPandas(_fit_batches(keys, periods, level), schema))
    return fitted.select(*keys, "h", shift_period(F.col("last"), F.col("h"), freq).alias("period"),
                         "qty", "method", "buckets")


def holt_winters(sparse: DataFrame, keys: list[str], periods: int = 3, freq: str = "M",
                 min_buckets: int = 4) -> DataFrame:
    """Damped Holt-Winters forecast for every series (`sparse_series` output) with at least
    `min_buckets` buckets. keys must be string columns. A series whose fit fails falls back to
    a straight line, then to its mean; `method` says which was used.
    """
    return _fit(sparse.where(F.col("n") >= min_buckets), keys, periods, freq).drop("buckets")


def forecast(df: DataFrame, keys: list[str], date_col: str, value_col: str, periods: int = 3,
             freq: str = "M", level: bool = False) -> DataFrame:
    """Forecast every keyed series: (keys, h, period, qty, method, buckets).

    Empty buckets count as zero. With `level`, the value is a level such as stock on a shelf, which
    stays as it was until the next reading.

    Buckets after resampling decide the method: none -> one row of 0 (Insufficient Data); one
    -> that bucket's whole value (Next Period); two or three -> straight line (Linear Trend);
    four or more -> Holt-Winters, falling back to a line, then to the mean. Every series with
    buckets is fitted in one Arrow-batched pass.
    """
    sparse = sparse_series(df, keys, date_col, value_col, freq, keep_empty=True)
    return _fit(sparse, keys, periods, freq, level).select(*keys, "h", "period", "qty", "method", "buckets")


def with_insights(fc: DataFrame, keys: list[str]) -> DataFrame:
    """Forecast rows with their series' peak, trend and advice attached, in one pass.

    The same figures as `forecast_insights`, computed by window aggregates over each series
    (a handful of rows) instead of an aggregate joined back, so the forecast is not computed
    twice.
    """
    w = Window.partitionBy(*keys)
    dated = F.col("period").isNotNull()
    peak = F.max_by(F.when(dated, F.struct("period", "qty")), F.when(dated, F.struct("qty", (-F.col("h")).alias("nh")))).over(w)
    first = F.min_by(F.when(dated, F.col("qty")), F.when(dated, F.col("h"))).over(w)
    last = F.max_by(F.when(dated, F.col("qty")), F.when(dated, F.col("h"))).over(w)
    trend = (F.when(last > first * 1.1, "Increasing").when(last < first * 0.9, "Decreasing")
             .when(first.isNotNull(), "Stable"))
    advice = F.element_at(F.create_map(*[F.lit(x) for kv in TREND_ADVICE.items() for x in kv]), trend)
    return fc.select("*", peak["period"].alias("peak_period"), peak["qty"].alias("peak_qty"),
                     trend.alias("trend"), advice.alias("advice"))


def forecast_insights(fc: DataFrame, keys: list[str]) -> DataFrame:
    """Per forecast series: total, peak period (earliest on ties), trend and stock advice."""
    g = fc.where(F.col("period").isNotNull()).groupBy(*keys).agg(
        F.sum("qty").alias("total"),
        F.max_by(F.struct("period", "qty"), F.struct("qty", (-F.col("h")).alias("nh"))).alias("peak"),
        F.min_by("qty", "h").alias("first_qty"), F.max_by("qty", "h").alias("last_qty"))
    trend = (F.when(F.col("last_qty") > F.col("first_qty") * 1.1, "Increasing")
             .when(F.col("last_qty") < F.col("first_qty") * 0.9, "Decreasing").otherwise("Stable"))
    advice = F.element_at(F.create_map(*[F.lit(x) for kv in TREND_ADVICE.items() for x in kv]), trend)
    return g.select(*keys, "total", F.col("peak.period").alias("peak_period"), F.col("peak.qty").alias("peak_qty"),
                    trend.alias("trend"), advice.alias("advice"),
                    F.round(100 * (F.col("last_qty") / F.nullif("first_qty", F.lit(0)) - 1), 1).alias("change_percent"))


# Functions of this module run inside Python workers (mapInPandas); pickle them by value
# so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
