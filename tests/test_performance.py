"""Price performance and daily valuations on hand-computed rows."""

import datetime as dt
import math
import statistics

from builders import d

from finlake.plans.performance import daily_valuation_history, price_performance, price_returns

ADJUSTED = "stock_ticker string, measurement_date date, close_price double"


def test_returns_falls_and_sector_medians(spark):
    closes = [("2024-01-30", 50.0), ("2024-02-28", 100.0), ("2024-03-01", 120.0), ("2024-03-15", 90.0), ("2024-03-31", 110.0)]
    bars = [("A", d(day), c) for day, c in closes] + [("A", d("2024-04-01"), None), ("A", d("2024-03-20"), 0.0)]
    bars += [("B", d("2024-02-01"), 10.0), ("B", d("2024-03-05"), 20.0), ("C", d("2024-03-05"), 5.0)]
    profile = spark.createDataFrame([("A", "Energy"), ("B", "Energy")], "stock_ticker string, sector string")
    found = {(r.stock_ticker, r.months): r for r in price_performance(spark.createDataFrame(bars, ADJUSTED), profile).collect()}
    assert len(found) == 9
    # A month before March 31 is the last day of February; the bar before that day starts the period.
    a = found["A", 1]
    assert (a.start_date, a.last_date, a.max_drawdown) == (d("2024-02-28"), d("2024-03-31"), 0.25)
    assert math.isclose(a.price_return, 0.1)
    assert math.isclose(a.volatility, statistics.stdev([120 / 100 - 1, 90 / 120 - 1, 110 / 90 - 1]))
    b = found["B", 1]
    assert (b.price_return, b.volatility, b.max_drawdown) == (1.0, None, 0.0)
    assert math.isclose(a.sector_median_return, 0.55) and a.sector_median_return == b.sector_median_return
    c = found["C", 1]
    assert (c.sector, c.start_date, c.price_return, c.volatility, c.max_drawdown, c.sector_median_return) == (None,) * 6


def test_a_companys_bars_are_sorted_once_and_never_multiplied(spark):
    bars = spark.createDataFrame([("A", d("2024-01-30"), 50.0)], ADJUSTED)
    plan = price_returns(bars)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1
    assert plan.index("Generate") < plan.index("Window")


def test_valuation_uses_the_latest_report_on_its_own_share_basis(spark):
    utc = dt.timezone.utc
    aligned = spark.createDataFrame(
        [("A", d("2021-12-31"), 10.0, 2.0, 100.0, 0.0), ("A", d("2022-12-31"), 20.0, 0.0, 200.0, 40.0)],
        "stock_ticker string, report_date date, shares_outstanding double, eps double, total_revenue double, operating_cash_flow double",
    )
    income = spark.createDataFrame(
        [
            ("A", "annual", d("2021-12-31"), dt.datetime(2022, 2, 1, tzinfo=utc)),
            ("A", "annual", d("2022-12-31"), dt.datetime(2023, 6, 1, tzinfo=utc)),
            ("A", "quarterly", d("2022-12-31"), dt.datetime(2020, 6, 1, tzinfo=utc)),
        ],
        "ticker string, period string, report_date date, fetched_at timestamp",
    )
    # Two new shares for one in March 2023: only the later report was fetched on the new basis.
    splits = spark.createDataFrame(
        [("A", dt.datetime(2023, 3, 1), 2.0, dt.datetime(2023, 3, 2, tzinfo=utc))],
        "ticker string, ex_date timestamp, ratio double, fetched_at timestamp",
    )
    bars = [("A", d("2021-06-01"), 5.0), ("A", d("2022-06-01"), 5.0), ("A", d("2022-12-31"), 6.0), ("B", d("2022-06-01"), 1.0)]
    history = daily_valuation_history(spark.createDataFrame(bars, ADJUSTED), aligned, income, splits)
    found = {(r.stock_ticker, r.measurement_date): tuple(r)[3:] for r in history.collect()}
    assert found == {
        ("A", d("2021-06-01")): (None,) * 5,
        ("A", d("2022-06-01")): (d("2021-12-31"), 100.0, 5.0, 1.0, None),
        ("A", d("2022-12-31")): (d("2022-12-31"), 120.0, None, 0.6, 3.0),
        ("B", d("2022-06-01")): (None,) * 5,
    }
