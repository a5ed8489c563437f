"""Series operators on small hand-made series, including the edge cases, and the
sparse forecast against the gap-filled one."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopledger.operators import forecast

D0 = dt.date(2024, 3, 1)


def _series(spark, values, key=None):
    rows = [(key, D0 + dt.timedelta(days=i), Decimal(str(v))) for i, v in enumerate(values)
            if v is not None]
    return spark.createDataFrame(rows, "k long, day date, revenue decimal(38,6)")


@pytest.mark.parametrize("values,slope,first,last", [
    ([10, 20, 30], 10.0, 30.0, 175.0),
    ([50, 40, 30], -10.0, 30.0, 20.0),
    ([30, None, 30], 0.0, 20.0, 20.0),
    ([31.98], 0.0, 31.98, 31.98),
])
def test_forecast_cases(spark, values, slope, first, last):
    daily = _series(spark, values).drop("k")
    filled = forecast.fill_daily_gaps(daily)
    trend = forecast.linear_trend(filled).first()
    assert trend.slope == pytest.approx(slope)
    rows = forecast.revenue_forecast(filled).orderBy("day").collect()
    assert len(rows) == 30
    assert rows[0].predicted_revenue == pytest.approx(first)
    assert rows[-1].predicted_revenue == pytest.approx(last)
    sparse = forecast.sparse_revenue_forecast(daily).orderBy("day").collect()
    assert [r.day for r in sparse] == [r.day for r in rows]
    for a, b in zip(sparse, rows):
        assert a.predicted_revenue == pytest.approx(b.predicted_revenue, rel=1e-9, abs=1e-9)


def test_no_sales_gives_no_rows(spark):
    empty = _series(spark, []).drop("k")
    assert forecast.revenue_forecast(forecast.fill_daily_gaps(empty)).count() == 0
    assert forecast.linear_trend(forecast.fill_daily_gaps(empty)).count() == 0
    assert forecast.sparse_revenue_forecast(empty).count() == 0


def test_keyed_sparse_forecast_matches_filled(spark):
    a = _series(spark, [5, None, None, 9, 1, None, 7, 3, None, None, 12], key=1)
    b = _series(spark, [100, 80, None, 60], key=2)
    c = _series(spark, [4], key=3)
    daily = a.unionByName(b).unionByName(c)
    dense = forecast.revenue_forecast(forecast.fill_daily_gaps(daily, by=["k"]), by=["k"])
    sparse = forecast.sparse_revenue_forecast(daily, by=["k"])
    joined = dense.join(sparse.withColumnRenamed("predicted_revenue", "s"), ["k", "day"], "full")
    rows = joined.collect()
    assert len(rows) == 90
    for r in rows:
        assert r.s == pytest.approx(r.predicted_revenue, rel=1e-9, abs=1e-9)


def test_moving_average_of_nine_days(spark):
    # The nine-day series of the reference edge case: 200, 0, 140.09, 26.268705, ...
    values = [200, None, 140.09, 26.268705, None, None, None, None, 8]
    filled = forecast.fill_daily_gaps(_series(spark, values).drop("k"))
    got = [round(r.moving_avg, 6) for r in forecast.rolling_mean(filled).orderBy("day").collect()]
    assert got == [200, 100, 113.363333, 91.589676, 73.271741, 61.059784, 52.336958,
                   23.765529, 24.908386]
    assert filled.agg(F.sum("revenue")).first()[0] == Decimal("374.358705")


def test_backtest_sees_only_the_past(spark):
    values = [(i * 37) % 101 for i in range(150)]
    whole = {r.origin: r for r in forecast.forecast_backtest(
        forecast.fill_daily_gaps(_series(spark, values).drop("k"))).collect()}
    assert sorted(whole) == [dt.date(2024, 3, 31), dt.date(2024, 4, 30), dt.date(2024, 5, 31),
                             dt.date(2024, 6, 30)][:len(whole)] and len(whole) >= 3
    for origin, row in whole.items():
        until = (origin - D0).days + 1
        past = forecast.fill_daily_gaps(_series(spark, values[:until]).drop("k"))
        days = [r.predicted_revenue for r in
                forecast.revenue_forecast(past).orderBy("day").collect()]
        after = values[until:until + 30]
        assert row.predicted == pytest.approx(sum(days))
        assert row.actual == sum(after)
        assert row.mean_abs_error == pytest.approx(
            sum(abs(a - b) for a, b in zip(after, days, strict=True)) / 30)
    short = forecast.fill_daily_gaps(_series(spark, [1] * 40).drop("k"))
    assert forecast.forecast_backtest(short).count() == 0
