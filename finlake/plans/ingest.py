"""Ingestion: landed rows -> current merged tables.

Every landed fetch re-sends its whole window, so one key arrives many times.
The merged tables keep the latest fetch per key, restricted to the universe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions.dates import trade_date_from_text
from finlake.functions.names import snake_case
from finlake.operators.merge import latest_per_key
from finlake.operators.pivot import pivot_winning_fetch
from finlake.operators.ranking import first_per_group
from finlake.schemas import MERGED_PRICE_COLUMNS, PROFILE_KEYS, UNIVERSE_ATTRIBUTES, StatementSpec
from finlake.sources.payloads import parsed_payloads
from finlake.sources.universe import restrict_to_universe

REPORT_KEYS = ["ticker", "period", "report_date"]


def no_nan(c: Column | str) -> Column:
    """NaN -> NULL (the provider's gap marker); NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def price_rows(price_bars: DataFrame, *kept: str) -> DataFrame:
    """Landed bars with ``trade_date`` parsed and NaN prices as NULL, and the ``kept`` columns as they are."""
    return price_bars.select(
        "ticker",
        trade_date_from_text("date").alias("trade_date"),
        *[no_nan(c).alias(c) for c in ("open", "high", "low", "close")],
        "volume",
        "load_id",
        "fetched_at",
        *kept,
    )


def merged_prices(price_bars: DataFrame, universe: DataFrame) -> DataFrame:
    """One current bar per (ticker, trade_date) of universe tickers: the latest fetch wins."""
    rows = price_rows(restrict_to_universe(price_bars, universe))
    value_cols = [c for c in MERGED_PRICE_COLUMNS if c not in ("ticker", "trade_date")]
    return latest_per_key(rows, ["ticker", "trade_date"], "fetched_at", value_cols)


def merged_prices_at(price_bars: DataFrame, universe: DataFrame, wanted: DataFrame) -> DataFrame:
    """Merged bars for only the (ticker, trade_date) pairs in ``wanted``.

    Merging is per (ticker, trade_date), so restricting landed bars to the
    wanted pairs first gives exactly those rows of :func:`merged_prices`
    without merging the whole price history.  The restriction is a semi
    join: broadcast when the pairs are few, otherwise a shuffle on the same
    keys the merge needs anyway.
    """
    rows = price_rows(restrict_to_universe(price_bars, universe)).join(wanted, ["ticker", "trade_date"], "left_semi")
    value_cols = [c for c in MERGED_PRICE_COLUMNS if c not in ("ticker", "trade_date")]
    return latest_per_key(rows, ["ticker", "trade_date"], "fetched_at", value_cols)


def newest_prices(price_bars: DataFrame, universe: DataFrame) -> DataFrame:
    """The merged bar of each universe ticker's newest trading day, in one scan of the landed bars.

    Ordering by trading day and then by fetch picks the day and its winning
    fetch at once.  Each task keeps one row per ticker before the shuffle.
    """
    rows = price_rows(restrict_to_universe(price_bars, universe)).where("trade_date is not null")
    return first_per_group(rows, ["ticker"], [F.col("trade_date").desc(), F.col("fetched_at").desc()])


def price_load_window(price_bars: DataFrame, as_of: str, backfill: bool) -> DataFrame:
    """Bars one price load takes: trade dates from ``as_of`` minus 48 months (backfill) or 1 month, to ``as_of``.

    Subtracting months keeps the day, clamped to the month's end.  Rows are
    kept as landed, repeats included, with ``trade_date`` added.  The bounds
    are put on the landed text, which sorts as the days do, so the scan can
    skip row groups outside the window.
    """
    months = 48 if backfill else 1
    end = F.to_date(F.lit(as_of))
    first, after = F.add_months(end, -months).cast("string"), F.date_add(end, 1).cast("string")
    inside = price_bars.filter((F.col("date") >= first) & (F.col("date") < after))
    return inside.withColumn("trade_date", trade_date_from_text("date"))


def statement_rows(cells: DataFrame, *kept: str) -> DataFrame:
    """Landed cells with the report date as a date, item names in snake_case and NaN as NULL, and the ``kept`` columns."""
    return cells.select(
        "ticker",
        "statement",
        "period",
        F.to_date("report_date").alias("report_date"),
        snake_case("line_item").alias("column_name"),
        no_nan("value").alias("value"),
        "load_id",
        "fetched_at",
        *kept,
    )


def statements_merged(cells: DataFrame, universe: DataFrame, spec: StatementSpec) -> DataFrame:
    """One current wide row per report (ticker, period, report_date) of one statement.

    The report's latest fetch wins as a whole: items it lacks are NULL.
    """
    rows = statement_rows(restrict_to_universe(cells.filter(F.col("statement") == spec.statement), universe))
    return pivot_winning_fetch(rows, REPORT_KEYS, "column_name", "value", "fetched_at", spec.merged_columns, carry=["load_id"])


def line_item_names(cells: DataFrame) -> DataFrame:
    """Every distinct landed line-item label with its snake_case column name."""
    return cells.select("line_item").distinct().select("line_item", snake_case("line_item").alias("column_name"))


def statement_schema_catalog(cells: DataFrame, universe: DataFrame) -> DataFrame:
    """The columns schema evolution gives each merged statement table, with fill counts.

    One row per (statement, period, column_name) landed for a universe
    ticker; ``reports`` counts reports whose winning fetch holds a value.
    """
    rows = statement_rows(restrict_to_universe(cells, universe))
    report = ["statement", "period", "ticker", "report_date"]
    per_item = rows.groupBy(*report, "column_name").agg(
        F.max("fetched_at").alias("item_at"), F.max_by("value", "fetched_at").alias("value")
    )
    # A report's group holds one row per distinct item name: bounded.
    win = F.max("item_at").over(Window.partitionBy(*report))
    filled = (F.col("item_at") == F.col("win")) & F.col("value").isNotNull()
    return (
        per_item.withColumn("win", win)
        .groupBy("statement", "period", "column_name")
        .agg(F.count_if(filled).cast("bigint").alias("reports"))
    )


def statement_load_window(cells: DataFrame, backfill: bool) -> DataFrame:
    """Cells an incremental load takes: only the newest report date of each fetched matrix."""
    if backfill:
        return cells
    fetch = Window.partitionBy("ticker", "statement", "period", "fetched_at")
    newest = F.max("report_date").over(fetch)
    return cells.withColumn("__newest", newest).filter(F.col("report_date") == F.col("__newest")).drop("__newest")


def latest_load(payloads: DataFrame) -> DataFrame:
    """One row: the load id of the latest landed profile fetch."""
    return payloads.agg(F.max_by("load_id", "fetched_at").alias("load_id"))


def profile_dimension(payloads: DataFrame, universe: DataFrame) -> DataFrame:
    """The profile dimension replaced by the latest profile load (no history kept).

    Only that load's rows count, so a company whose fetch failed there has
    no row.  Payloads that do not parse are left out (see payload_rejects).
    """
    # A global aggregate has exactly one row, so broadcasting it is bounded.
    rows = payloads.join(F.broadcast(latest_load(payloads)), "load_id")
    rows = first_per_group(profile_rows(restrict_to_universe(rows, universe), "fetched_at"), ["ticker"], [F.col("fetched_at").desc()])
    return rows.drop("fetched_at")


def profile_rows(payloads: DataFrame, *kept: str) -> DataFrame:
    """Every payload that parses, as columns, with the ``kept`` columns."""
    fields = []
    for key, column in PROFILE_KEYS:
        v = F.col(f"j.{key}")
        if column == "market_cap":
            v = v.cast("double")
        fields.append(v.alias(column))
    return parsed_payloads(payloads).select("ticker", *fields, "load_id", *kept)


def universe_attributes(payloads: DataFrame) -> DataFrame:
    """Per ticker, the attributes universe selection needs from its latest parseable payload.

    ``marketCap`` is 0 when the key is missing and NULL when it is null.
    """
    rows = first_per_group(parsed_payloads(payloads), ["ticker"], [F.col("fetched_at").desc()])
    cap = F.when(F.array_contains("keys", "marketCap"), F.col("j.marketCap")).otherwise(F.lit(0)).cast("bigint")
    return rows.select("ticker", *[F.col(f"j.{key}").alias(out) for out, key in UNIVERSE_ATTRIBUTES], cap.alias("marketCap"))
