"""Tables as the market-data provider sends them, read into landed rows.

A file holds one JSON object per line: the provider's comma-separated text
under ``table`` and, beside it, what is known about the fetch (``load_id``,
``fetched_at`` and, where the text doesn't name them, the ticker, statement
and period).  Spark splits such files by lines, so one fetch is the largest
thing a task must hold.

A table that can't be read whole gives no rows at all: it is set aside with
the reason, and the other tables still load.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.session import stored

PRICE_FETCH = "load_id string, fetched_at timestamp"
STATEMENT_FETCH = f"ticker string, statement string, period string, {PRICE_FETCH}"

MEASURES = ("open", "high", "low", "close", "volume")
BARS = "ticker string, date string, open double, high double, low double, close double, volume bigint"
CELLS = "report_date timestamp_ntz, line_item string, value double"


class BrokenTable(ValueError):
    """Why a provider table can't be read."""


def _lines(text: str | None) -> list[list[str]]:
    lines = [line for line in csv.reader(io.StringIO(text or "", newline=""), strict=True) if line]
    if not lines:
        raise BrokenTable("empty table")
    if len({len(line) for line in lines}) > 1:
        raise BrokenTable("lines of different length")
    return lines


def _number(field: str, kind: type = float) -> float | int | None:
    if not field:
        return None
    try:
        return kind(field)
    except ValueError:
        raise BrokenTable(f"not a number: {field[:40]}") from None


def _day(field: str) -> dt.datetime:
    try:
        return dt.datetime.fromisoformat(field)
    except ValueError:
        raise BrokenTable(f"not a date: {field[:40]}") from None


def price_table(text: str | None) -> list[tuple]:
    """Bars of a table whose columns are named on two levels: the measure above, the ticker below.

    Columns may come in any order and belong to several tickers, which gives a
    bar per date and ticker.  A measure that a ticker lacks is NULL.
    """
    measures, tickers, *days = _lines(text)
    measures = [name.strip().lower() for name in measures[1:]]
    if not measures or not set(measures) <= set(MEASURES):
        raise BrokenTable("no header level with measures")
    if not all(tickers[1:]) or any(ticker.replace(".", "", 1).isdigit() for ticker in tickers[1:]):
        raise BrokenTable("no header level with tickers")
    columns = list(zip(tickers[1:], measures))
    if len(set(columns)) < len(columns):
        raise BrokenTable("two columns of one name")
    bars = []
    for date, *fields in days:
        if date == "Date" and not any(fields):  # the name of the first column, on a line of its own
            continue
        _day(date)
        found = {column: _number(field, int if column[1] == "volume" else float) for column, field in zip(columns, fields)}
        bars += [(ticker, date, *(found.get((ticker, m)) for m in MEASURES)) for ticker in dict.fromkeys(tickers[1:])]
    return bars


def statement_table(text: str | None) -> list[tuple]:
    """Cells of a table with line items down and report dates across; empty fields are cells without a value."""
    (_, *dates), *items = _lines(text)
    if not dates:
        raise BrokenTable("no report dates")
    days = [_day(date) for date in dates]
    return [(day, label, _number(field)) for label, *fields in items for day, field in zip(days, fields)]


def _read(spark: SparkSession, path: str, fetch: str, parse: Callable, row: str, quarantine: str) -> DataFrame:
    def whole(text: str | None) -> tuple[str | None, list[tuple]]:
        try:
            return None, parse(text)
        except (ValueError, csv.Error) as broken:
            return str(broken), []

    # A plain function gets a hundred tables at a time; Arrow would send ten thousand, each up to years of bars.
    parsed = F.udf(whole, f"reason string, rows array<struct<{row}>>".join(("struct<", ">")))
    tables = spark.read.schema(f"{fetch}, `table` string").json(path)
    read = stored(tables.withColumn("read", parsed("table")), "provider-tables")
    read.where("read.reason is not null").select(*read.columns[:-1], "read.reason").write.parquet(quarantine)
    return read.select(*read.columns[:-2], F.inline("read.rows"))


def _columns(*schemas: str) -> Sequence[str]:
    return [field.split()[0] for schema in schemas for field in schema.split(", ")]


def read_price_tables(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """Landed bars from the price tables under ``path``; broken tables go to the new folder ``quarantine``."""
    return _read(spark, path, PRICE_FETCH, price_table, BARS, quarantine).select(*_columns(BARS, PRICE_FETCH))


def read_statement_tables(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """Landed cells from the statement tables under ``path``; broken tables go to the new folder ``quarantine``."""
    rows = _read(spark, path, STATEMENT_FETCH, statement_table, CELLS, quarantine)
    return rows.select("ticker", "statement", "period", *_columns(CELLS, PRICE_FETCH))
