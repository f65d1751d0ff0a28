"""Small staged tables built row by row for hand-computed cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from finlake.schemas import BALANCE, CASH_FLOW, INCOME, StatementSpec


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def staged(spark: SparkSession, spec: StatementSpec, period: str, rows: list[dict]) -> DataFrame:
    """A staged statement table; measures not given are NULL."""
    cols = ["stock_ticker", "report_type", "report_date", *spec.staged_columns, "load_id"]
    schema = ", ".join(
        ["stock_ticker string", "report_type string", "report_date date"]
        + [f"{c} double" for c in spec.staged_columns]
        + ["load_id string"]
    )
    data = []
    for r in rows:
        full = {"report_type": period, "load_id": "L1", **r}
        full["report_date"] = d(full["report_date"]) if isinstance(full["report_date"], str) else full["report_date"]
        data.append(tuple(float(full[c]) if c in spec.staged_columns and full.get(c) is not None else full.get(c) for c in cols))
    return spark.createDataFrame(data, schema)


def income(spark, period, rows):
    return staged(spark, INCOME, period, rows)


def balance(spark, period, rows):
    return staged(spark, BALANCE, period, rows)


def cash_flow(spark, period, rows):
    return staged(spark, CASH_FLOW, period, rows)


def prices(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Staged bars from (ticker, date, close)."""
    data = [(t, d(day), c, c, c, c, 100, "L1") for t, day, c in rows]
    schema = (
        "stock_ticker string, measurement_date date, open_price double, high_price double, low_price double, "
        "close_price double, trading_volume bigint, load_id string"
    )
    return spark.createDataFrame(data, schema)


def quarters(n: int, start_year: int = 2022) -> list[str]:
    ends = ["03-31", "06-30", "09-30", "12-31"]
    return [f"{start_year + i // 4}-{ends[i % 4]}" for i in range(n)]
