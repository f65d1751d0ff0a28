"""Index constituent tables from stored web pages.

Regular expressions over flat, well-formed tables: the first ``<table>`` of
a page, its first row of ``<th>`` cells as the header, then each ``<tr>`` of
``<td>`` cells as a data row.  Nested tables and merged cells are not
supported.  Each page's row is processed where it is read, with no shuffle.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType


@F.pandas_udf(ArrayType(StringType()))
def decoded(cells: pd.Series) -> pd.Series:
    """Cell texts with each character reference decoded once; impossible code points become U+FFFD.

    Python's standard library holds the whole table of names.  Only the cells
    of constituent tables come here, not the pages.
    """
    return cells.map(lambda row: row if row is None else [html.unescape(text or "") for text in row])


def cell_texts(raw: Column) -> Column:
    """The texts of an array of cells: tags removed, character references decoded, surrounding white space trimmed."""
    plain = F.transform(raw, lambda c: F.regexp_replace(c, r"<[^>]*>", ""))
    return F.transform(decoded(plain), lambda c: F.regexp_replace(c, r"^[\s\u00a0]+|[\s\u00a0]+$", ""))


def _cells(row: Column, tag: str) -> Column:
    return F.regexp_extract_all(row, F.lit(rf"(?is)<{tag}\b[^>]*>(.*?)</{tag}\s*>"), 1)


def table_column(pages: DataFrame, header: str = "Symbol", id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per data row of each page's first table: ``page_id, row_position, symbol``.

    ``symbol`` is the text of the cell under the header whose text is
    exactly ``header``.  A page with no table, or no such column, gives no
    rows.
    """
    table = F.regexp_extract(F.col(html_col), r"(?is)<table\b.*?</table\s*>", 0)
    rows = F.regexp_extract_all(table, F.lit(r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"), 1)
    staged = pages.select(F.col(id_col).alias("page_id"), rows.alias("rows"))
    header_row = F.try_element_at(F.filter("rows", lambda r: r.rlike(r"(?i)<th\b")), F.lit(1))
    staged = staged.withColumn("header_cells", cell_texts(_cells(header_row, "th"))).select(
        "page_id",
        "rows",
        F.array_position("header_cells", header).alias("col_idx"),
        F.array_position(F.col("rows"), header_row).alias("header_pos"),
    ).filter(F.col("col_idx") > 0)
    data_rows = F.filter(
        F.slice("rows", F.col("header_pos") + 1, F.greatest(F.size("rows") - F.col("header_pos"), F.lit(0))),
        lambda r: r.rlike(r"(?i)<td\b"),
    )
    exploded = staged.select("page_id", "col_idx", F.posexplode(data_rows).alias("pos", "row"))
    cell = F.try_element_at(_cells(F.col("row"), "td"), F.col("col_idx").cast("int"))
    symbol = F.when(cell.isNotNull(), F.element_at(cell_texts(F.array(cell)), 1))
    return exploded.select(
        "page_id",
        (F.col("pos") + 1).cast("bigint").alias("row_position"),
        symbol.alias("symbol"),
    )
