"""Wide statement tables over several loads."""

import datetime as dt
from pathlib import Path

from support import data_dir

from finlake import jobs
from finlake.plans import wide_statements
from finlake.sources.universe import universe_tickers

SCHEMA = "ticker string, statement string, period string, report_date timestamp_ntz, line_item string, value double, load_id string, fetched_at timestamp"


def _cells(spark, load, rows):
    at = dt.datetime(2024, load, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([("A", "income", "annual", dt.datetime(year, 12, 31), item, value, f"L{load}", at) for year, item, value in rows], SCHEMA)


def test_a_new_item_adds_a_column_and_earlier_files_stay(spark, tmp_path):
    universe = universe_tickers(spark.createDataFrame([(1, "A")], "line_no bigint, ticker string"))
    first, second, again = (str(tmp_path / x) for x in ("first", "second", "again"))
    cells = [(2022, "Total Revenue", 1.0), (2022, "TotalRevenue", 2.0), (2022, "EBIT", 5.0), (2023, "Total Revenue", float("nan"))]
    wide_statements.write_load(_cells(spark, 1, cells), universe, first)
    files = {p: p.read_bytes() for p in Path(first).rglob("*") if p.is_file()}
    later = _cells(spark, 2, [(2022, "Total Revenue", 3.0), (2022, "New Item", 7.0)])
    wide_statements.write_load(later, universe, second)
    wide_statements.write_load(later, universe, again)
    assert files == {p: p.read_bytes() for p in Path(first).rglob("*") if p.is_file()}

    before = wide_statements.read_table(spark, [first], "income", "annual")
    assert {r.report_date.year: (r.total_revenue, r.ebit, r.load_id) for r in before.collect()} == {2022: (2.0, 5.0, "L1"), 2023: (None, None, "L1")}
    after = wide_statements.read_table(spark, [first, second], "income", "annual")
    assert {r.report_date.year: (r.total_revenue, r.ebit, r.new_item, r.load_id) for r in after.collect()} == {
        2022: (3.0, None, 7.0, "L2"),
        2023: (None, None, None, "L1"),
    }
    repeated = wide_statements.read_table(spark, [first, second, again], "income", "annual")
    assert sorted(repeated.collect()) == sorted(after.collect())


def test_columns_are_those_of_the_catalog(spark, tmp_path):
    root, out = data_dir("odd"), str(tmp_path / "statements")
    jobs.full_statement_tables(spark, root, out)
    listed = {(r.statement, r.period, r.column_name) for r in jobs.statement_schema_catalog(spark, root).collect()}
    keys = ("ticker", "report_date", "load_id", "fetched_at")
    written = {
        (*table, c) for table in wide_statements.TABLES for c in wide_statements.read_table(spark, [out], *table).columns if c not in keys
    }
    assert written == listed
