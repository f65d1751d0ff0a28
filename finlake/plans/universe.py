"""Universe discovery: the largest distinct companies of an index.

Symbols come from the index's stored constituent pages, attributes from the
companies' latest parseable profile payloads.  One share class is kept per
company name (the first listed), then the k largest by market cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlake.operators.ranking import first_per_group, top_k
from finlake.schemas import UNIVERSE_ATTRIBUTES
from finlake.sources.html import table_column

ATTRIBUTE_COLUMNS = ["ticker", *[out for out, _ in UNIVERSE_ATTRIBUTES], "marketCap"]


def constituents_from_html(pages: DataFrame) -> DataFrame:
    """The ``Symbol`` column of each page's first table, in row order."""
    return table_column(pages, "Symbol")


def listed_positions(constituents: DataFrame) -> DataFrame:
    """Distinct normalised symbols with their first listing position (1-based, by page then row).

    A symbol listed twice keeps its first position.  Rows are numbered within
    their page and follow the rows of all earlier pages; only one count per
    page is summed in order.
    """
    syms = constituents.select(
        F.translate(F.col("symbol"), ".", "-").alias("ticker"), "page_id", "row_position"
    ).filter(F.col("ticker").isNotNull())
    first = syms.groupBy("ticker").agg(F.min(F.struct("page_id", "row_position")).alias("at")).select(
        "ticker", F.col("at.page_id").alias("page_id"), F.col("at.row_position").alias("row_position")
    )
    pages = first.groupBy("page_id").agg(F.count("*").alias("rows"))
    pages = pages.select("page_id", (F.sum("rows").over(Window.orderBy("page_id")) - F.col("rows")).alias("before"))
    within = F.row_number().over(Window.partitionBy("page_id").orderBy("row_position"))
    numbered = first.withColumn("within", within).join(pages, "page_id")
    return numbered.select("ticker", (F.col("before") + F.col("within")).alias("position"))


def dedupe_by_display_name(constituents: DataFrame, attributes: DataFrame) -> DataFrame:
    """One listed share class per company name: the symbol with the smallest position.

    Symbols without attributes are dropped; all NULL names form one group.
    The group's first row is found with a partial limit before the shuffle,
    so even a very large group sends one row per task.
    """
    joined = listed_positions(constituents).join(attributes, "ticker")
    kept = first_per_group(joined, ["displayName"], [F.col("position").asc()])
    return kept.select(*ATTRIBUTE_COLUMNS, "position")


def top_by_market_cap(deduped: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` largest companies by market cap (NULL last, ties by position), ranked."""
    order = [F.col("marketCap").desc_nulls_last(), F.col("position").asc()]
    return top_k(deduped, order, k, rank_name="cap_rank")


def select_universe(pages: DataFrame, attributes: DataFrame, k: int = 50) -> DataFrame:
    """The universe selection: up to ``k`` companies with their attributes."""
    top = top_by_market_cap(dedupe_by_display_name(constituents_from_html(pages), attributes), k)
    return top.select(*ATTRIBUTE_COLUMNS)


def preview(top: DataFrame, n: int = 10) -> list:
    """The first ``n`` ranked rows of :func:`top_by_market_cap`, for display (bounded by ``n``)."""
    return top.orderBy("cap_rank").limit(n).collect()
