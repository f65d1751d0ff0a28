"""Merges against a brute-force Python version on random small landings."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from finlake.plans import ingest
from finlake.schemas import INCOME
from finlake.sources.universe import universe_tickers

UTC = dt.timezone.utc
BAR_SCHEMA = "ticker string, date string, open double, high double, low double, close double, volume bigint, load_id string, fetched_at timestamp"
CELL_SCHEMA = "ticker string, statement string, period string, report_date timestamp_ntz, line_item string, value double, load_id string, fetched_at timestamp"
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

closes = st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 5, allow_nan=False).map(lambda x: round(x, 2)))
bar = st.tuples(st.sampled_from(["A", "B", "Z"]), st.integers(1, 4), st.sampled_from(["", " 00:00:00"]), closes, st.integers(0, 6))
cell = st.tuples(
    st.sampled_from(["A", "Z"]),
    st.sampled_from(["annual", "quarterly"]),
    st.integers(0, 1),
    st.sampled_from(["Total Revenue", "TotalRevenue", "Net Income", "EBIT", "Gross Profit"]),
    closes,
    st.integers(0, 4),
)


def clean(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


@SETTINGS
@given(st.lists(bar, min_size=1, max_size=25))
def test_price_merge_equals_brute_force(spark, raw):
    # One fetch (ticker, fetch hour) writes one date format and one close per day, as the landing promises.
    fetch_close = {}
    rows = []
    for ticker, day, suffix, close, hour in raw:
        key = (ticker, day, hour)
        close = fetch_close.setdefault(key, close)
        fmt = fetch_close.setdefault((ticker, hour, "fmt"), suffix)
        fetched = dt.datetime(2024, 2, 1, hour, tzinfo=UTC)
        rows.append((ticker, f"2024-01-0{day}{fmt}", 1.0, 1.0, 1.0, close, hour, f"L{hour}", fetched))
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    universe = universe_tickers(spark.createDataFrame([(1, "A"), (2, " z ")], "line_no bigint, ticker string"))
    got = {(r["ticker"], r["trade_date"].day): (clean(r["close"]), r["load_id"]) for r in ingest.merged_prices(bars, universe).collect()}
    expected = {}
    for ticker, date, _, _, _, close, _, load, fetched in rows:
        if ticker not in ("A", "Z"):
            continue
        key = (ticker, int(date[8:10]))
        if key not in expected or fetched > expected[key][0]:
            expected[key] = (fetched, clean(close), load)
    assert got == {k: (v[1], v[2]) for k, v in expected.items()}


@SETTINGS
@given(st.lists(cell, min_size=1, max_size=25))
def test_statement_merge_equals_brute_force(spark, raw):
    # Within one fetch an item has one spelling and one value, as the landing promises.
    names = {"Total Revenue": 0, "TotalRevenue": 0, "Net Income": 1, "EBIT": 2, "Gross Profit": 3}
    seen = {}
    rows = []
    for ticker, period, year, item, value, hour in raw:
        item, value = seen.setdefault((ticker, period, year, names[item], hour), (item, value))
        report = dt.datetime(2022 + year, 12, 31)
        rows.append((ticker, "income", period, report, item, value, f"L{hour}", dt.datetime(2024, 2, 1, hour, tzinfo=UTC)))
    cells = spark.createDataFrame(rows, CELL_SCHEMA)
    universe = universe_tickers(spark.createDataFrame([(1, "A"), (2, "Z")], "line_no bigint, ticker string"))
    got = {
        (r["ticker"], r["period"], r["report_date"].year): (r["total_revenue"], r["net_income"], r["ebit"], r["gross_profit"], r["load_id"])
        for r in ingest.statements_merged(cells, universe, INCOME).collect()
    }
    win = {}
    for ticker, _, period, report, _, _, load, fetched in rows:
        key = (ticker, period, report.year)
        if key not in win or fetched > win[key][0]:
            win[key] = (fetched, load)
    expected = {}
    for key, (fetched, load) in win.items():
        values = [None] * 4
        for ticker, _, period, report, item, value, _, f in rows:
            if (ticker, period, report.year) == key and f == fetched:
                values[names[item]] = clean(value)
        expected[key] = (*values, load)
    assert got == expected
