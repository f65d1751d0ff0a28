"""Provider tables: every layout the provider sends, and broken tables set aside with their reason."""

import datetime as dt
import json

from finlake.sources.provider_tables import read_price_tables, read_statement_tables

FETCH = {"load_id": "1.a", "fetched_at": "2024-05-01T12:00:00Z"}


def _write(folder, tables):
    folder.mkdir()
    (folder / "one.json").write_text("".join(json.dumps(FETCH | table) + "\n" for table in tables))
    return str(folder)


# All tables are made up for the test.
def test_price_tables(spark, tmp_path):
    good = [
        "Price,Close,Open,Volume\nTicker,AB,AB,AB\nDate,,,\n2024-04-30,1.5,,7\n2024-04-29 00:00:00,1e-3,2,\n",
        'Price,Close,"High",Close\nTicker,AB,CD,CD\n2024-04-30,3,4,5',
    ]
    broken = {
        "empty table": None,
        "no header level with measures": "Ticker,AB\n2024-04-30,1\n",
        "no header level with tickers": "Price,Close\n2024-04-30,1\n",
        "not a number: n/a": "Price,Close\nTicker,AB\n2024-04-29,1\n2024-04-30,n/a\n",
        "not a date: total": "Price,Close\nTicker,AB\ntotal,1\n",
        "lines of different length": "Price,Close\nTicker,AB\n2024-04-30,1,2\n",
        "two columns of one name": "Price,Close,Close\nTicker,AB,AB\n2024-04-30,1,2\n",
    }
    path = _write(tmp_path / "tables", [{"table": text} for text in [*broken.values(), *good]])
    rows = read_price_tables(spark, path, str(tmp_path / "aside"))
    assert sorted((tuple(r)[:7] for r in rows.collect()), key=str) == sorted(
        [
            ("AB", "2024-04-30", None, None, None, 1.5, 7),
            ("AB", "2024-04-29 00:00:00", 2.0, None, None, 0.001, None),
            ("AB", "2024-04-30", None, None, None, 3.0, None),
            ("CD", "2024-04-30", None, 4.0, None, 5.0, None),
        ],
        key=str,
    )
    aside = {r["reason"]: r["table"] for r in spark.read.parquet(str(tmp_path / "aside")).collect()}
    assert aside == broken


def test_statement_tables(spark, tmp_path):
    text = ',2024-03-31,2023-12-31 00:00:00\n"Total ""net"", all\nitems ",1,\nEBIT,-2.5,3e9\n'
    fetch = {"ticker": "AB", "statement": "income", "period": "quarterly"}
    tables = [text, "item\nEBIT\n", ",2024-03-31\nEBIT,high\n", ",soon\nEBIT,1\n"]
    path = _write(tmp_path / "tables", [fetch | {"table": t} for t in tables])
    rows = read_statement_tables(spark, path, str(tmp_path / "aside")).collect()
    march, december, label = dt.datetime(2024, 3, 31), dt.datetime(2023, 12, 31), 'Total "net", all\nitems '
    assert {(r.report_date, r.line_item, r.value) for r in rows} == {
        (march, label, 1.0), (december, label, None), (march, "EBIT", -2.5), (december, "EBIT", 3e9)
    }
    assert {tuple(r)[:3] for r in rows} == {("AB", "income", "quarterly")} and len(rows) == 4
    reasons = {r["reason"] for r in spark.read.parquet(str(tmp_path / "aside")).collect()}
    assert reasons == {"no report dates", "not a number: high", "not a date: soon"}
