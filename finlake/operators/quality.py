"""Data-quality checks: each returns the violating rows (empty means pass).

A NULL passes every check except ``not_null``.  Each check is a filter over
one table, so checks run with the table's own partitioning and no shuffle;
the report counts all bindings of one table in a single aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def non_negative_failures(value: Column) -> Column:
    """Fails when below 0; zero and NULL pass."""
    return value < 0


def product_failures(actual: Column, a: Column, b: Column, tolerance: float = 0.01) -> Column:
    """Fails when ``|actual - a * b| > tolerance``; any NULL passes."""
    return F.abs(actual - a * b) > tolerance


def day_gap(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier)


def gap_failures(later: Column, earlier: Column, max_days: int) -> Column:
    """Fails when ``later - earlier`` in days is below 0 or above ``max_days``; NULL passes."""
    g = day_gap(later, earlier)
    return (g < 0) | (g > max_days)


def not_null_failures(value: Column) -> Column:
    return value.isNull()


def check_non_negative(df: DataFrame, table: str, column: str, key: str, date: str) -> DataFrame:
    """Rows whose ``column`` is negative, labelled with the table and column."""
    return df.filter(non_negative_failures(F.col(column))).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(key).alias("stock_ticker"),
        F.col(date).alias("report_date"),
        F.col(column).cast("double").alias("value"),
    )


def check_product(df: DataFrame, table: str, column: str, a: str, b: str, key: str, date: str, tolerance: float = 0.01) -> DataFrame:
    """Rows whose ``column`` differs from ``a * b`` by more than ``tolerance``."""
    return df.filter(product_failures(F.col(column), F.col(a), F.col(b), tolerance)).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(key).alias("stock_ticker"),
        F.col(date).alias("report_date"),
        F.col(column).alias("actual_value"),
        (F.col(a) * F.col(b)).alias("expected_value"),
    )


def check_not_null(df: DataFrame, table: str, column: str, key: str, date: str) -> DataFrame:
    return df.filter(not_null_failures(F.col(column))).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(key).alias("stock_ticker"),
        F.col(date).alias("report_date"),
    )


@dataclass(frozen=True)
class Check:
    """One bound check: a failure predicate over a table's columns."""

    table_name: str
    column_name: str
    check_name: str
    fails: Column


def count_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Failure counts of several checks on one table, in one pass.

    One global aggregate of ``count_if`` per check, then one row per check.
    """
    counts = df.agg(*[F.count_if(F.coalesce(c.fails, F.lit(False))).alias(f"__c{i}") for i, c in enumerate(checks)])
    rows = [
        F.struct(
            F.lit(c.table_name).alias("table_name"),
            F.lit(c.column_name).alias("column_name"),
            F.lit(c.check_name).alias("check_name"),
            F.col(f"__c{i}").cast("bigint").alias("failures"),
        )
        for i, c in enumerate(checks)
    ]
    return counts.select(F.inline(F.array(*rows)))
