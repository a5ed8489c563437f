"""Daily revenue series: gap filling, trailing mean, straight-line trend, forecast.

Every operator takes an optional ``by`` list of key columns, so one call runs a
separate series per key (per product, say) in parallel: windows partition by the
key and the per-series statistics are one grouped aggregate. A series is bounded
by its calendar span, not by the data volume behind it, so a hot key never makes
a large window partition. Without keys the series is one small partition of at
most a few thousand days, produced after the daily aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import money

MOVING_DAYS = 7
HORIZON = 30
TREND_WEIGHT = 0.5
ANOMALY_LOOKBACK = 28
ANOMALY_SIGMAS = 3.0


def _keys(by):
    return list(by or [])


def fill_daily_gaps(daily: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per day from the first to the last day of each series; days
    without revenue get 0. ``daily`` holds ``day, revenue`` (plus keys), a row per day.
    Each row is stretched to the day before the next one, so the input is read once."""
    keys = _keys(by)
    following = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    last = F.coalesce(F.date_sub(following, 1), F.col("day"))
    return (daily.select(*keys, F.col("day").alias("_sold"), "revenue",
                         F.sequence("day", last).alias("_days"))
            .select(*keys, "_sold", "revenue", F.explode("_days").alias("day"))
            .select(*keys, "day", F.when(F.col("day") == F.col("_sold"), F.coalesce(
                "revenue", money.zero6())).otherwise(money.zero6()).cast(money.AMOUNT6)
                .alias("revenue")))


def rolling_mean(filled: DataFrame, by: list[str] | None = None,
                 window: int = MOVING_DAYS) -> DataFrame:
    """Adds ``moving_avg``: mean revenue over the day and the ``window - 1`` days
    before it, as a double; the first days average what exists."""
    keys = _keys(by)
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(-(window - 1), 0)
    return filled.withColumn("moving_avg", F.avg("revenue").over(w).cast("double"))


def series_stats(smoothed: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per series: first and last day, least-squares slope and intercept of revenue
    on days since the first day, and the last day's moving average.

    A one-day series has no defined slope; it gets slope 0 and that day's revenue
    as intercept.
    """
    keys = _keys(by)
    x = F.datediff("day", F.lit("1970-01-01").cast("date")).cast("double")
    y = F.col("revenue").cast("double")
    stats = (smoothed.groupBy(*keys)
             .agg(F.min("day").alias("first_day"),
                  F.max("day").alias("last_day"),
                  F.regr_slope(y, x).alias("b"),
                  F.avg(y).alias("mean_y"),
                  F.avg(x).alias("mean_x"),
                  F.min(x).alias("min_x"),
                  F.max_by("moving_avg", "day").alias("last_moving_avg"))
             .where(F.col("last_day").isNotNull()))
    slope = F.coalesce("b", F.lit(0.0))
    # The line through the means, re-expressed with x counted from the first day.
    intercept = F.col("mean_y") - slope * (F.col("mean_x") - F.col("min_x"))
    return stats.select(*keys, "first_day", "last_day", slope.alias("slope"),
                        intercept.alias("intercept"), "last_moving_avg")


def linear_trend(filled: DataFrame, by: list[str] | None = None) -> DataFrame:
    keys = _keys(by)
    stats = series_stats(rolling_mean(filled, by), by)
    return stats.select(*keys, "slope", "intercept")


def _horizon_rows(stats: DataFrame, keys, horizon: int) -> DataFrame:
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    return (stats.select("*", h)
            .withColumn("day", F.date_add("last_day", F.col("h")))
            .withColumn("trend", F.col("intercept") + F.col("slope")
                        * F.datediff("day", "first_day").cast("double")))


def project_trend(filled: DataFrame, by: list[str] | None = None,
                  horizon: int = HORIZON) -> DataFrame:
    """The fitted line on the ``horizon`` days after the last day of each series."""
    keys = _keys(by)
    stats = series_stats(rolling_mean(filled, by), by)
    return _horizon_rows(stats, keys, horizon).select(*keys, "day", "trend")


def revenue_forecast(filled: DataFrame, by: list[str] | None = None,
                     horizon: int = HORIZON, weight: float = TREND_WEIGHT) -> DataFrame:
    """``weight`` x max(trend, 0) + (1 - weight) x the last moving average.

    Only the trend is clamped; the moving average is the same for every forecast
    day. No sales gives no rows.
    """
    keys = _keys(by)
    stats = series_stats(rolling_mean(filled, by), by)
    return (_horizon_rows(stats, keys, horizon)
            .select(*keys, "day",
                    (F.lit(weight) * F.greatest(F.col("trend"), F.lit(0.0))
                     + F.lit(1.0 - weight) * F.col("last_moving_avg"))
                    .alias("predicted_revenue")))


def revenue_anomaly_days(filled: DataFrame, by: list[str] | None = None,
                         lookback: int = ANOMALY_LOOKBACK,
                         sigmas: float = ANOMALY_SIGMAS) -> DataFrame:
    """Days more than ``sigmas`` population deviations away from the mean of the
    ``lookback`` days before them (the day itself excluded)."""
    keys = _keys(by)
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(-lookback, -1)
    y = F.col("revenue").cast("double")
    scored = filled.select(*keys, "day", "revenue",
                           F.count(F.lit(1)).over(w).alias("n"),
                           F.avg(y).over(w).alias("baseline"),
                           F.stddev_pop(y).over(w).alias("s"))
    dev = F.col("revenue").cast("double") - F.col("baseline")
    return (scored.where((F.col("n") == lookback) & (F.col("s") > 0)
                         & (F.abs(dev) > F.lit(sigmas) * F.col("s")))
            .select(*keys, "day", "revenue", "baseline", (dev / F.col("s")).alias("z")))


def sparse_series_stats(daily: DataFrame, by: list[str] | None = None,
                        window: int = MOVING_DAYS) -> DataFrame:
    """The statistics of :func:`series_stats` computed from the days that have
    revenue only, without building the zero-filled grid.

    With n = days from the first to the last sale and x counted from the first
    day, zero days add nothing to the sums of y and x*y, and the sums of x and x^2
    over the grid are n(n-1)/2 and (n-1)n(2n-1)/6. The last moving average is the
    revenue of the last ``window`` calendar days over min(window, n). So the work
    is proportional to the days with sales, however long or sparse a series is.
    """
    keys = _keys(by)
    if not keys:
        one = sparse_series_stats(daily.withColumn("_series", F.lit(0)), ["_series"], window)
        return one.drop("_series")
    # A series has a row per day at most, so a window over it is bounded, and the sales behind it
    # are read once.
    whole = Window.partitionBy(*keys)
    bounded = daily.withColumns({"first_day": F.min("day").over(whole),
                                 "last_day": F.max("day").over(whole)})
    y = F.col("revenue").cast("double")
    x = F.datediff("day", "first_day").cast("double")
    recent = F.datediff("last_day", "day") < window
    agg = (bounded.groupBy(*keys, "first_day", "last_day")
           .agg(F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"),
                F.sum(F.when(recent, y).otherwise(0.0)).alias("recent")))
    n = (F.datediff("last_day", "first_day") + 1).cast("double")
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    slope = F.when(n > 1, (n * F.col("sxy") - sx * F.col("sy")) / (n * sxx - sx * sx)) \
        .otherwise(F.lit(0.0))
    return (agg.withColumn("slope", slope)
            .select(*keys, "first_day", "last_day", "slope",
                    ((F.col("sy") - F.col("slope") * sx) / n).alias("intercept"),
                    (F.col("recent") / F.least(n, F.lit(float(window)))).alias("last_moving_avg")))


def sparse_revenue_forecast(daily: DataFrame, by: list[str] | None = None,
                            horizon: int = HORIZON, weight: float = TREND_WEIGHT) -> DataFrame:
    """:func:`revenue_forecast` of the gap-filled series, computed from the sales
    days alone (see :func:`sparse_series_stats`)."""
    keys = _keys(by)
    return (_horizon_rows(sparse_series_stats(daily, by), keys, horizon)
            .select(*keys, "day",
                    (F.lit(weight) * F.greatest(F.col("trend"), F.lit(0.0))
                     + F.lit(1.0 - weight) * F.col("last_moving_avg"))
                    .alias("predicted_revenue")))


def forecast_backtest(filled: DataFrame, horizon: int = HORIZON, weight: float = TREND_WEIGHT
                      ) -> DataFrame:
    """How :func:`revenue_forecast` would have done at each past month end.

    An origin is the last day of a month with ``horizon`` days of the series after it; its
    forecast uses the days up to it alone. All origins are fitted in one pass: the sums
    that a least-squares line needs run along the series, and each day's line follows from
    the sums so far. Returns ``origin``, the exact ``actual`` revenue of the horizon, the
    ``predicted`` sum, and the mean absolute error per day of the forecast and of
    the origin's moving average alone.
    """
    past = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    y, n = F.col("revenue").cast("double"), F.col("n")
    x = F.row_number().over(Window.orderBy("day")) - 1
    fitted = (rolling_mean(filled).withColumn("x", x.cast("double"))
              .select("day", "moving_avg", "x", (F.col("x") + 1).alias("n"),
                      F.sum(y).over(past).alias("sy"), F.sum(F.col("x") * y).over(past).alias("sxy"),
                      F.max("day").over(Window.partitionBy()).alias("last_day"))
              .where((F.col("day") == F.last_day("day"))
                     & (F.date_add("day", horizon) <= F.col("last_day"))))
    mean_x = (n - 1) / 2
    slope = F.when(n > 1, (F.col("sxy") - mean_x * F.col("sy")) * 12 / (n * (n * n - 1))) \
        .otherwise(F.lit(0.0))
    lines = (fitted.withColumn("slope", slope)
             .withColumn("level", F.col("sy") / n - F.col("slope") * mean_x)
             .select(F.col("day").alias("origin"), "moving_avg", "x", "slope", "level",
                     F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")))
    trend = F.col("level") + F.col("slope") * (F.col("x") + F.col("ahead"))
    forecast = (F.lit(weight) * F.greatest(trend, F.lit(0.0))
                + F.lit(1.0 - weight) * F.col("moving_avg"))
    days = lines.select("origin", "moving_avg", forecast.alias("forecast"),
                        F.date_add("origin", F.col("ahead")).alias("day"))
    return (days.join(filled, "day").groupBy("origin")
            .agg(money.exact_sum("revenue").alias("actual"),
                 F.sum("forecast").alias("predicted"),
                 F.avg(F.abs(y - F.col("forecast"))).alias("mean_abs_error"),
                 F.avg(F.abs(y - F.col("moving_avg"))).alias("baseline_abs_error")))
