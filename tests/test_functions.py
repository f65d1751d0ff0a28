"""Column expressions on small rows built here, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from finlake.functions import fiscal_year_label, normalize_ticker, round_half_away, safe_divide, snake_case, trade_date_from_text, utc_date


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_snake_case_joins_spaced_and_joined_spellings(spark):
    labels = [
        ("Total Revenue",), ("TotalRevenue",), ("Net PPE",), ("NetPPE",), ("Diluted EPS",), ("DilutedEPS",),
        ("EBITDA",), ("EBIT",), ("Cash And Cash Equivalents",), ("Selling General And Administration",),
        ("  Gross  Profit ",), ("ABCDef",), ("Q4Revenue",),
    ]
    got = _one(spark, snake_case("s"), labels, "s string")
    assert got == [
        "total_revenue", "total_revenue", "net_ppe", "net_ppe", "diluted_eps", "diluted_eps",
        "ebitda", "ebit", "cash_and_cash_equivalents", "selling_general_and_administration",
        "gross_profit", "abc_def", "q4_revenue",
    ]


def test_normalize_ticker_trims_upper_cases_and_rewrites_share_class(spark):
    rows = [(" abcd.b ",), ("ZQX\t",), ("\n",), (None,), ("",), ("brk-a",)]
    assert _one(spark, normalize_ticker("t"), rows, "t string") == ["ABCD-B", "ZQX", None, None, None, "BRK-A"]


def test_fiscal_year_label(spark):
    rows = [(1,), (2,), (3,), (11,)]
    assert _one(spark, fiscal_year_label("r"), rows, "r bigint") == ["FY0 (Latest)", "FY-1", "FY-2", "FY-10"]


def test_round_half_away_from_zero(spark):
    rows = [(1.005,), (-1.005,), (2.675,), (0.125,), (-0.125,), (None,), (-0.001,)]
    got = _one(spark, round_half_away("x", 2), rows, "x double")
    # 1.005 * 100 is just below the half in binary, so it rounds down;
    # 2.675 * 100 is exactly 267.5 and rounds up.
    assert got[0] == 1.0 and got[1] == -1.0 and got[2] == 2.68
    assert got[3] == 0.13 and got[4] == -0.13 and got[5] is None
    assert str(got[6]) == "0.0"


def test_safe_divide_gives_null_for_zero_or_null(spark):
    rows = [(1.0, 0.0), (1.0, None), (None, 2.0), (3.0, 2.0), (1.0, -0.0)]
    assert _one(spark, safe_divide(F.col("a"), F.col("b")), rows, "a double, b double") == [None, None, None, 1.5, None]


def test_trade_date_reads_both_landed_formats(spark):
    rows = [("2020-01-02",), ("2020-01-02 00:00:00",)]
    assert _one(spark, trade_date_from_text("d"), rows, "d string") == [dt.date(2020, 1, 2)] * 2


def test_utc_date_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1719792000 * 1_000_000 - 1,), (1719792000 * 1_000_000,)], "us bigint")
        got = [r[0] for r in df.select(utc_date(F.timestamp_micros("us"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2024, 6, 30), dt.date(2024, 7, 1)]
