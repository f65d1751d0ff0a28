"""Wide statement tables that keep every line item the provider ever sent.

There are six: one per statement and period, with one row per (ticker,
report_date) and one nullable column per landed item.  Each load writes a
folder of its own.  A table is all its loads' files read together, the latest
fetch of a report winning, so an item that appears for the first time adds a
column and earlier files stay as they are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.operators.ranking import first_per_group
from finlake.plans.ingest import statement_rows
from finlake.plans.tables import write_table
from finlake.schemas import SPECS, StatementSpec
from finlake.session import stored
from finlake.sources.universe import restrict_to_universe

PERIODS = ("annual", "quarterly")
TABLES = [(statement, period) for statement in SPECS for period in PERIODS]
KEYS = ["ticker", "report_date"]
FETCH = ["load_id", "fetched_at"]


def write_load(cells: DataFrame, universe: DataFrame, folder: str) -> None:
    """Write one load's reports as the six tables' files under ``folder``.

    A report takes all its values from its latest fetch; an item that fetch
    lacks is NULL.  Where several labels of the fetch give one column, the
    greatest number counts.
    """
    table = ["statement", "period"]
    rows = statement_rows(restrict_to_universe(cells, universe))
    items = rows.groupBy(*table, *KEYS, "column_name").agg(F.max(F.struct("fetched_at", "value", "load_id")).alias("item"))
    # A report has one row per distinct item here, so its window is small.
    newest = F.max(F.struct("item.fetched_at", "item.load_id")).over(Window.partitionBy(*table, *KEYS))
    items = items.withColumn("newest", newest).select(
        *table,
        *KEYS,
        "column_name",
        F.when(F.col("item.fetched_at") == F.col("newest.fetched_at"), F.col("item.value")).alias("value"),
        "newest.load_id",
        "newest.fetched_at",
    )
    items = stored(items, "statement-items")
    names = defaultdict(list)
    # As many rows as the provider has item labels: a schema, not data.
    for row in items.select(*table, "column_name").distinct().sort("column_name").collect():
        names[row.statement, row.period].append(row.column_name)
    for statement, period in TABLES:
        own = items.where((F.col("statement") == statement) & (F.col("period") == period))
        columns = names[statement, period]
        wide = own.groupBy(*KEYS, *FETCH).pivot("column_name", columns).agg(F.max("value")) if columns else own.select(*KEYS, *FETCH)
        write_table(wide, f"{folder}/{statement}_{period}", KEYS)


def read_table(
    spark: SparkSession, folders: Sequence[str], statement: str, period: str, companies: DataFrame | None = None
) -> DataFrame:
    """One wide table, from the ``folders`` of all its loads, or only the rows of some ``companies`` (``ticker``)."""
    files = spark.read.option("mergeSchema", True).parquet(*(f"{folder}/{statement}_{period}" for folder in folders))
    if companies is not None:
        files = files.join(companies, "ticker", "left_semi")
    items = sorted(set(files.columns) - {*KEYS, *FETCH})
    return first_per_group(files, KEYS, [F.col("fetched_at").desc()]).select(*KEYS, *(f"`{c}`" for c in items), *FETCH)


def known_items(wide: DataFrame, spec: StatementSpec, period: str) -> DataFrame:
    """The items the warehouse computes with, in the shape of the merged statement tables."""
    items = [F.col(c) if c in wide.columns else F.lit(None).cast("double").alias(c) for c in spec.merged_columns]
    return wide.select("ticker", F.lit(period).alias("period"), "report_date", *items, *FETCH)


def statement_values(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Every value of the six tables that isn't NULL, one per row."""

    def values(statement: str, period: str) -> DataFrame:
        wide = read_table(spark, folders, statement, period)
        items = [c for c in wide.columns if c not in (*KEYS, *FETCH)]
        entries = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in items))
        return wide.select(
            F.lit(statement).alias("statement"),
            F.lit(period).alias("period"),
            *KEYS,
            F.inline(entries.cast("array<struct<column_name:string,value:double>>")),
            "load_id",
        ).where("value is not null")

    return reduce(DataFrame.unionByName, (values(*table) for table in TABLES))
