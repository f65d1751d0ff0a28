"""Merges, payload parsing, universe handling and constituent extraction on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from finlake.operators.merge import latest_per_key, upsert
from finlake.plans import ingest, universe
from finlake.schemas import INCOME
from finlake.sources.payloads import parsed_payloads, payload_rejects
from finlake.sources.universe import universe_tickers

UTC = dt.timezone.utc
BAR_SCHEMA = "ticker string, date string, open double, high double, low double, close double, volume bigint, load_id string, fetched_at timestamp"
CELL_SCHEMA = "ticker string, statement string, period string, report_date timestamp_ntz, line_item string, value double, load_id string, fetched_at timestamp"
PAYLOAD_SCHEMA = "ticker string, payload string, load_id string, fetched_at timestamp"


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


def tickers(spark, *symbols):
    return spark.createDataFrame([(i, s) for i, s in enumerate(symbols)], "line_no bigint, ticker string")


def test_universe_is_distinct_normalised_and_order_free(spark):
    u = universe_tickers(tickers(spark, "zqx", " ZQX ", "abc.b\t", None, "", "  "))
    assert sorted(r[0] for r in u.collect()) == ["ABC-B", "ZQX"]


def test_merged_prices_latest_fetch_wins_and_nan_becomes_null(spark):
    bars = spark.createDataFrame([
        ("A", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 10, "L1", ts(2, 12)),
        ("A", "2024-01-02 00:00:00", 2.0, 2.0, 2.0, float("nan"), 0, "L2", ts(5)),
        ("A", "2024-01-02", 2.0, 2.0, 2.0, float("nan"), 0, "L2", ts(5)),
        ("A", "2024-01-03", 3.0, 3.0, 3.0, None, 5, "L1", ts(2, 12)),
        ("X", "2024-01-03", 3.0, 3.0, 3.0, 3.0, 5, "L1", ts(2, 12)),
    ], BAR_SCHEMA)
    rows = {r["trade_date"]: r for r in ingest.merged_prices(bars, universe_tickers(tickers(spark, "A"))).collect()}
    assert len(rows) == 2
    assert rows[dt.date(2024, 1, 2)]["close"] is None and rows[dt.date(2024, 1, 2)]["load_id"] == "L2"
    assert rows[dt.date(2024, 1, 3)]["close"] is None and rows[dt.date(2024, 1, 3)]["volume"] == 5


def test_merge_is_idempotent_and_order_free(spark):
    bars = spark.createDataFrame([
        ("A", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 10, "L1", ts(2)),
        ("A", "2024-01-02", 2.0, 2.0, 2.0, 2.0, 20, "L2", ts(3)),
        ("A", "2024-01-03", 3.0, 3.0, 3.0, 3.0, 30, "L1", ts(2)),
    ], BAR_SCHEMA)
    u = universe_tickers(tickers(spark, "A"))
    once = ingest.merged_prices(bars, u)
    twice = ingest.merged_prices(bars.unionByName(bars), u)
    reordered = ingest.merged_prices(bars.orderBy(F.desc("fetched_at")).repartition(3), u)
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(reordered.collect())


def test_upsert_replaces_whole_rows(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("b", None), ("c", 3)], "k string, v int")
    once = upsert(target, batch, ["k"])
    assert sorted(once.collect(), key=str) == sorted(upsert(once, batch, ["k"]).collect(), key=str)
    assert {r["k"]: r["v"] for r in once.collect()} == {"a": 1, "b": None, "c": 3}


def test_latest_per_key_keeps_null_of_the_winner(spark):
    df = spark.createDataFrame([("k", 1.0, 1), ("k", None, 2)], "k string, v double, o int")
    assert latest_per_key(df, ["k"], "o", ["v"]).collect()[0]["v"] is None


def test_statement_merge_replaces_the_whole_report(spark):
    day = dt.datetime(2023, 12, 31)
    cells = spark.createDataFrame([
        ("A", "income", "annual", day, "Total Revenue", 10.0, "L1", ts(2)),
        ("A", "income", "annual", day, "Gross Profit", 4.0, "L1", ts(2)),
        ("A", "income", "annual", day, "TotalRevenue", 11.0, "L2", ts(9)),
        ("A", "income", "annual", day, "DilutedEPS", float("nan"), "L2", ts(9)),
        ("A", "income", "quarterly", day, "Total Revenue", 3.0, "L1", ts(2)),
        ("B", "income", "annual", day, "Total Revenue", 3.0, "L1", ts(2)),
    ], CELL_SCHEMA)
    rows = ingest.statements_merged(cells, universe_tickers(tickers(spark, "A")), INCOME).collect()
    by_period = {r["period"]: r for r in rows}
    assert len(rows) == 2
    annual = by_period["annual"]
    assert annual["total_revenue"] == 11.0 and annual["gross_profit"] is None and annual["diluted_eps"] is None
    assert annual["load_id"] == "L2" and annual["report_date"] == dt.date(2023, 12, 31)


def test_schema_catalog_counts_reports_the_winner_fills(spark):
    day = dt.datetime(2023, 12, 31)
    cells = spark.createDataFrame([
        ("A", "income", "annual", day, "EBITDA", 1.0, "L1", ts(2)),
        ("A", "income", "annual", day, "Total Revenue", 1.0, "L2", ts(3)),
        ("A", "income", "annual", day, "Basic EPS", float("nan"), "L2", ts(3)),
    ], CELL_SCHEMA)
    rows = {r["column_name"]: r["reports"] for r in ingest.statement_schema_catalog(cells, universe_tickers(tickers(spark, "A"))).collect()}
    assert rows == {"ebitda": 0, "total_revenue": 1, "basic_eps": 0}


def test_statement_load_window_keeps_each_fetch_newest_period(spark):
    cells = spark.createDataFrame([
        ("A", "income", "annual", dt.datetime(2023, 12, 31), "Total Revenue", 1.0, "L1", ts(2)),
        ("A", "income", "annual", dt.datetime(2022, 12, 31), "Total Revenue", 1.0, "L1", ts(2)),
        ("A", "income", "annual", dt.datetime(2022, 12, 31), "Total Revenue", 1.0, "L0", ts(1)),
    ], CELL_SCHEMA)
    kept = ingest.statement_load_window(cells, backfill=False).collect()
    assert sorted((r["load_id"], r["report_date"].year) for r in kept) == [("L0", 2022), ("L1", 2023)]
    assert ingest.statement_load_window(cells, backfill=True).count() == 3


def test_price_load_window_clamps_to_month_end(spark):
    bars = spark.createDataFrame([
        ("A", d, 1.0, 1.0, 1.0, 1.0, 1, "L", ts(2)) for d in ["2024-11-29", "2024-11-30", "2024-12-31", "2025-01-01"]
    ], BAR_SCHEMA)
    kept = ingest.price_load_window(bars, "2024-12-31", backfill=False).collect()
    assert sorted(r["date"] for r in kept) == ["2024-11-30", "2024-12-31"]


# Payload texts below are made up for the test.
PAYLOADS = [
    ("A", '{"shortName": "Acme & Co", "sector": "Tech", "marketCap": 5, "fullTimeEmployees": 7}', "P1", ts(2)),
    ("A", '{"shortName": "Acme \\u00e9", "sector": null}', "P2", ts(9)),
    ("B", '{"shortName": "Bo', "P2", ts(9)),
    ("C", "<html><body>429 Too Many Requests</body></html>", "P2", ts(9)),
    ("D", None, "P2", ts(9)),
    ("E", "null", "P2", ts(9)),
    ("F", "[1, 2]", "P2", ts(9)),
    ("G", "{}", "P2", ts(9)),
    ("H", '{"a": 1} {"b": 2}', "P2", ts(9)),
]


def test_payload_rejects_and_profile_replacement(spark):
    payloads = spark.createDataFrame(PAYLOADS, PAYLOAD_SCHEMA)
    rejects = {r["ticker"]: r["reason"] for r in payload_rejects(payloads).collect()}
    assert rejects == {"B": "malformed", "C": "malformed", "D": "missing", "E": "malformed", "F": "malformed", "H": "malformed"}
    prof = {r["ticker"]: r for r in ingest.profile_dimension(payloads, universe_tickers(tickers(spark, "A", "B", "G"))).collect()}
    assert set(prof) == {"A", "G"}
    assert prof["A"]["short_name"] == "Acme é" and prof["A"]["sector"] is None and prof["A"]["load_id"] == "P2"


def test_universe_attributes_market_cap_defaults(spark):
    payloads = spark.createDataFrame([
        ("A", '{"longName": "Acme", "marketCap": 5}', "P1", ts(2)),
        ("B", '{"longName": "Bolt"}', "P1", ts(2)),
        ("C", '{"longName": "Core", "marketCap": null}', "P1", ts(2)),
        ("C", "not json", "P2", ts(9)),
    ], PAYLOAD_SCHEMA)
    rows = {r["ticker"]: r["marketCap"] for r in ingest.universe_attributes(payloads).collect()}
    assert rows == {"A": 5, "B": 0, "C": None}


# A constituent page made up for the test: symbol in the second column, a
# header repeated later, a second table that is not read.
PAGE = """<html><body><table><tr><th>Name</th><th> Symbol
</th></tr>
<tr><td>Acme</td><td><a href="x"> X.A </a></td></tr>
<tr><td>Acme &amp; Sons</td><td>X.B</td></tr>
<tr><th>Name</th><th>Symbol</th></tr>
<tr><td>Bolt</td><td>Y</td></tr></table>
<table><tr><th>Symbol</th></tr><tr><td>NOPE</td></tr></table></body></html>"""


def test_constituents_from_first_table(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, "<html>no table</html>"), (3, "<table><tr><th>Ticker</th></tr><tr><td>Q</td></tr></table>")], "page_id bigint, html string")
    rows = universe.constituents_from_html(pages).orderBy("row_position").collect()
    assert [(r["page_id"], r["row_position"], r["symbol"]) for r in rows] == [(1, 1, "X.A"), (1, 2, "X.B"), (1, 3, "Y")]


def test_dedupe_keeps_first_listed_share_class_then_top_k(spark):
    pages = spark.createDataFrame([(1, PAGE)], "page_id bigint, html string")
    attrs = spark.createDataFrame(
        [("X-A", "Acme", 5), ("X-B", "Acme", 9), ("Y", "Bolt", 7)], "ticker string, displayName string, marketCap bigint"
    )
    for c in ["state", "city", "country", "industry", "industryKey", "industryDisp", "sector", "sectorKey", "sectorDisp"]:
        attrs = attrs.withColumn(c, F.lit(None).cast("string"))
    deduped = universe.dedupe_by_display_name(universe.constituents_from_html(pages), attrs)
    top = universe.top_by_market_cap(deduped, 2).orderBy("cap_rank").collect()
    assert [(r["ticker"], r["position"], r["cap_rank"]) for r in top] == [("Y", 3, 1), ("X-A", 1, 2)]


def test_normalize_columns_and_collisions(spark):
    import pytest

    from finlake.functions.names import normalize_columns

    df = spark.createDataFrame([(1, 2)], "fullTimeEmployees int, longBusinessSummary int")
    assert normalize_columns(df).columns == ["full_time_employees", "long_business_summary"]
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1, 2)], "`Net PPE` int, NetPPE int"))


def test_evolve_schema_adds_a_nullable_column(spark):
    from finlake.operators.merge import evolve_schema, stamp_load_id

    old = stamp_load_id(spark.createDataFrame([(1.0,)], "total_revenue double"), "L1")
    new = stamp_load_id(spark.createDataFrame([(2.0, 5.0)], "total_revenue double, ebitda double"), "L2")
    rows = sorted(evolve_schema(old, new).collect(), key=lambda r: r["load_id"])
    assert [(r["total_revenue"], r["ebitda"], r["load_id"]) for r in rows] == [(1.0, None, "L1"), (2.0, 5.0, "L2")]


def test_universe_csv_round_trip(spark, tmp_path):
    from finlake.sources.universe import read_universe_csv, write_universe_csv

    df = spark.createDataFrame([("ZQX", "Zeqix"), ("ABC-B", "Abc")], "ticker string, displayName string")
    write_universe_csv(df, str(tmp_path / "universe"))
    assert sorted(r[0] for r in read_universe_csv(spark, str(tmp_path / "universe")).collect()) == ["ABC-B", "ZQX"]


def test_merge_restricted_to_keys_equals_filtered_full_merge(spark):
    bars = spark.createDataFrame([
        ("A", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 10, "L1", ts(2)),
        ("A", "2024-01-02", 2.0, 2.0, 2.0, None, 20, "L2", ts(3)),
        ("A", "2024-01-03", 3.0, 3.0, 3.0, 3.0, 30, "L1", ts(2)),
        ("A", "2024-01-04 00:00:00", 4.0, 4.0, 4.0, 4.0, 40, "L3", ts(4)),
        ("B", "2024-01-02", 5.0, 5.0, 5.0, 5.0, 50, "L1", ts(2)),
    ], BAR_SCHEMA)
    u = universe_tickers(tickers(spark, "A", "B"))
    wanted = spark.createDataFrame([("A", dt.date(2024, 1, 2)), ("A", dt.date(2024, 1, 4)), ("C", dt.date(2024, 1, 2))], "ticker string, trade_date date")
    full = ingest.merged_prices(bars, u).join(wanted, ["ticker", "trade_date"], "left_semi")
    assert sorted(ingest.merged_prices_at(bars, u, wanted).collect()) == sorted(full.collect())
    last = {r["ticker"]: r["trade_date"] for r in ingest.newest_prices(bars, u).collect()}
    assert last == {"A": dt.date(2024, 1, 4), "B": dt.date(2024, 1, 2)}


def test_payloads_are_parsed_strictly(spark):
    # Deliberately broken payloads, made up for the test.
    texts = {
        "good": '{"marketCap": 1.5e12, "x": [1, {"y": "it\'s"}]} ',
        "decimal": '{"marketCap": 123.5}',
        "bracket": '{"a": 1}]',
        "brace": '{"a": 1}}',
        "quotes": "{'a': 1}",
        "two": '{"a": 1}, {"b": 2}',
        "more": '{"a": 1}, "b": 2',
        "array": "[1]",
    }
    rows = [(ticker, text, "P1", ts(1)) for ticker, text in texts.items()]
    payloads = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    assert {r["ticker"] for r in payload_rejects(payloads).collect()} == set(texts) - {"good", "decimal"}
    parsed = {r["ticker"]: r["j"]["marketCap"] for r in parsed_payloads(payloads).collect()}
    assert parsed == {"good": 1.5e12, "decimal": 123.5}


def test_character_references_are_decoded(spark):
    page = "<table><tr><th>&#83;ymbol</th></tr><tr><td>&nbsp;BRK&#46;B&#xA0;</td></tr><tr><td>A&#x26;#46;&amp;</td></tr></table>"
    pages = spark.createDataFrame([(1, page)], "page_id bigint, html string")
    assert [r["symbol"] for r in universe.constituents_from_html(pages).orderBy("row_position").collect()] == ["BRK.B", "A&#46;&"]


def test_every_kind_of_character_reference_is_decoded_once(spark):
    cells = {"&#9999999;A": "\ufffdA", "A&#38;lt;B": "A&lt;B", "&eacute;&ndash;x": "é–x", "&#0;&#xD800;B": "\ufffd\ufffdB", "&bogus;": "&bogus;", "": ""}
    page = "<table><tr><th>Symbol</th></tr>" + "".join(f"<tr><td>{cell}</td></tr>" for cell in cells) + "<tr><td/></tr></table>"
    pages = spark.createDataFrame([(1, page)], "page_id bigint, html string")
    assert [r["symbol"] for r in universe.constituents_from_html(pages).orderBy("row_position").collect()] == [*cells.values(), None]
