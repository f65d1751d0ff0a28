"""Restatement audit on rows built here."""

import datetime as dt

from finlake.plans import audit
from finlake.sources.universe import universe_tickers

UTC = dt.timezone.utc
CELL_SCHEMA = "ticker string, statement string, period string, report_date timestamp_ntz, line_item string, value double, load_id string, fetched_at timestamp"
BAR_SCHEMA = "ticker string, date string, open double, high double, low double, close double, volume bigint, load_id string, fetched_at timestamp"


def t(day):
    return dt.datetime(2024, 1, day, tzinfo=UTC)


def universe(spark):
    return universe_tickers(spark.createDataFrame([(1, "A")], "line_no bigint, ticker string"))


def test_statement_versions_only_for_restated_items(spark):
    day = dt.datetime(2023, 12, 31)
    cells = spark.createDataFrame([
        ("A", "income", "annual", day, "Total Revenue", 10.0, "L1", t(1)),
        ("A", "income", "annual", day, "TotalRevenue", 10.0, "L2", t(2)),
        ("A", "income", "annual", day, "Total Revenue", 12.0, "L3", t(3)),
        ("A", "income", "annual", day, "Total Revenue", float("nan"), "L4", t(4)),
        ("A", "income", "annual", day, "Net Income", 1.0, "L1", t(1)),
        ("A", "income", "annual", day, "Net Income", 1.0, "L3", t(3)),
        ("B", "income", "annual", day, "Net Income", 5.0, "L3", t(3)),
    ], CELL_SCHEMA)
    rows = audit.statement_restatements(cells, universe(spark)).orderBy("version").collect()
    assert [(r["column_name"], r["version"], r["value"], r["fetches"]) for r in rows] == [
        ("total_revenue", 1, 10.0, 2), ("total_revenue", 2, 12.0, 1), ("total_revenue", 3, None, 1),
    ]
    assert rows[0]["first_fetched_at"] == t(1).replace(tzinfo=None) and rows[0]["last_fetched_at"] == t(2).replace(tzinfo=None)


def test_price_restatements_show_partial_bars_and_splits(spark):
    bars = spark.createDataFrame([
        ("A", "2024-01-02", 1.0, 1.0, 1.0, 100.0, 5, "L1", t(2)),
        ("A", "2024-01-02", 1.0, 1.0, 1.0, 50.0, 5, "L9", t(20)),
        ("A", "2024-01-03", 1.0, 1.0, 1.0, 80.0, 5, "L1", t(3)),
        ("A", "2024-01-03", 1.0, 1.0, 1.0, 80.0, 5, "L2", t(4)),
        ("A", "2024-01-04", 1.0, 1.0, 1.0, None, 5, "L1", t(4)),
        ("A", "2024-01-04", 1.0, 1.0, 1.0, 7.0, 5, "L2", t(5)),
    ], BAR_SCHEMA)
    rows = audit.price_restatements(bars, universe(spark)).collect()
    assert [(r["trade_date"], r["versions"], r["first_close"], r["final_close"], r["close_ratio"]) for r in rows] == [
        (dt.date(2024, 1, 2), 2, 100.0, 50.0, 2.0)
    ]


def test_splits_show_between_consecutive_fetches(spark):
    def bars(load, at, closes):
        return [("A", f"2023-12-{day:02}", 1.0, 1.0, 1.0, close, 5, load, at) for day, close in closes]

    rows = bars("L1", t(1), [(27, 60.0), (28, 66.0), (29, 72.0)])
    rows += bars("L2", t(5), [(27, 30.0), (28, 33.0), (29, 36.0)])  # two for one
    rows += bars("L2", t(5), [(27, 30.0), (28, 33.0), (29, 36.0)])  # landed again
    rows += bars("L3", t(9), [(29, 12.0)])  # three for one, a short re-fetch
    # A bar fetched on its own trading day was partial: no split.
    rows.append(("A", "2024-01-02", 1.0, 1.0, 1.0, 10.0, 5, "L1", t(2)))
    rows.append(("A", "2024-01-02", 1.0, 1.0, 1.0, 11.0, 5, "L2", t(5)))
    out = audit.split_adjustments(spark.createDataFrame(rows, BAR_SCHEMA), universe(spark)).orderBy("adjusted_at").collect()
    day = dt.date(2023, 12, 29)
    assert [tuple(r) for r in out] == [
        ("A", 2.0, 3, dt.date(2023, 12, 27), day, t(5).replace(tzinfo=None)),
        ("A", 3.0, 1, day, day, t(9).replace(tzinfo=None)),
    ]


def test_price_load_coverage_counts_missed_universe_tickers(spark):
    bars = spark.createDataFrame([
        ("A", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 5, "L1", t(2)),
        ("A", "2024-01-03", 1.0, 1.0, 1.0, 1.0, 5, "L1", t(2)),
        ("X", "2024-01-03", 1.0, 1.0, 1.0, 1.0, 5, "L1", t(2)),
        ("B", "2024-01-31 00:00:00", 1.0, 1.0, 1.0, 1.0, 5, "L2", t(31)),
    ], BAR_SCHEMA)
    u = universe_tickers(spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "line_no bigint, ticker string"))
    rows = {r["load_id"]: r for r in audit.price_load_coverage(bars, u).collect()}
    assert (rows["L1"]["bars"], rows["L1"]["tickers"], rows["L1"]["universe_missing"]) == (3, 2, 2)
    assert (rows["L2"]["universe_missing"], rows["L2"]["last_trade_date"]) == (2, dt.date(2024, 1, 31))


def test_statement_load_coverage(spark):
    day = dt.datetime(2023, 12, 31)
    cells = spark.createDataFrame([
        ("A", "income", "annual", day, "Total Revenue", 1.0, "L1", t(2)),
        ("A", "income", "annual", day, "Net Income", 1.0, "L1", t(2)),
        ("A", "balance", "annual", day, "Total Assets", 1.0, "L1", t(2)),
        ("X", "income", "annual", day, "Total Revenue", 1.0, "L1", t(3)),
    ], CELL_SCHEMA)
    rows = audit.statement_load_coverage(cells, universe(spark)).collect()
    assert [(r["cells"], r["reports"], r["tickers"], r["universe_missing"]) for r in rows] == [(4, 3, 2, 0)]
