"""Landing tables, resolved by name under a configurable root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from finlake.schemas import LANDING_TABLES


def raw_table_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the landing table ``name`` stored as Parquet under ``root``.

    A table is either ``<root>/<name>.parquet`` or a folder of that name;
    both read the same way.  Filters and projections applied later are
    pushed into this scan by Spark.
    """
    if name not in LANDING_TABLES:
        raise ValueError(f"unknown landing table {name!r}; expected one of {LANDING_TABLES}")
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Landing:
    """The landing tables under one root."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return raw_table_scan(self.spark, self.root, name)

    @property
    def price_bars(self) -> DataFrame:
        return self.table("price_bars")

    @property
    def statement_cells(self) -> DataFrame:
        return self.table("statement_cells")

    @property
    def company_payloads(self) -> DataFrame:
        return self.table("company_payloads")

    @property
    def ticker_list(self) -> DataFrame:
        return self.table("ticker_list")

    @property
    def index_pages(self) -> DataFrame:
        return self.table("index_pages")

    @property
    def stock_splits(self) -> DataFrame:
        return self.table("stock_splits")
