"""The refresh job: merge landed data, stage it, rebuild every derived table, run the checks.

Each stage reads the previous stage's *written* tables, so the lineage of a
stage starts at files on shared storage: a lost executor recomputes from
there, never from the raw landing.

A refresh writes to a new folder and never touches an earlier one.  An
incremental refresh writes only what its load changes: the months of bars and
the statement reports in it, and of each derived table the companies (or
sectors) whose figures differ.  For everything else its ``folders`` table
names the earlier refresh folders to read, which must therefore be kept.

Layout of a refresh folder::

    folders                              where each price month, each load's statements and each table's layers are
    changes/<table>                      whose rows the increment added, changed or removed
    merged/prices (by trade month), merged/latest_prices, merged/<statement>_<period>
    profile, quarantine/payloads
    <one folder per published table>
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.functions.dates import utc_date
from finlake.operators.asof import forward_dates
from finlake.operators.changes import differences
from finlake.operators.merge import latest_per_key, merge_latest
from finlake.operators.ranking import first_per_group
from finlake.plans import checks, ingest, marts, staging, statements, wide_statements
from finlake.plans.tables import (
    HISTORY_PARTITION,
    MERGED_PRICE_PARTITION,
    PRICE_PARTITION,
    write_history_by_year,
    write_merged_prices,
    write_prices_by_month,
    write_table,
)
from finlake.schemas import MERGED_PRICE_COLUMNS, SPECS
from finlake.session import stored
from finlake.sources.landing import Landing
from finlake.sources.payloads import payload_rejects
from finlake.sources.sinks import replace_table
from finlake.sources.universe import restrict_to_universe, universe_tickers

# The published tables a refresh writes, in build order, with their clustering keys.
PUBLISHED = (
    ("stage_prices", None),
    ("stage_profile", ("stock_ticker",)),
    ("stage_income_annual", ("stock_ticker", "report_date")),
    ("stage_income_quarterly", ("stock_ticker", "report_date")),
    ("stage_balance_annual", ("stock_ticker", "report_date")),
    ("stage_balance_quarterly", ("stock_ticker", "report_date")),
    ("stage_cash_flow_annual", ("stock_ticker", "report_date")),
    ("stage_cash_flow_quarterly", ("stock_ticker", "report_date")),
    ("annual_financials", ("stock_ticker", "report_date")),
    ("ttm_snapshot", ("stock_ticker",)),
    ("ttm_line_items", ("stock_ticker", "latest_report_date", "financial_category")),
    ("current_valuation", ("sector", "stock_ticker")),
    ("historical_metrics", None),
    ("liquidity_capital_structure", ("stock_ticker",)),
    ("sector_heatmap", ("sector",)),
    ("yoy_growth", ("stock_ticker",)),
    ("quality_report", ("table_name", "column_name")),
)

PRICE_KEYS = ["ticker", "trade_date"]

# Derived tables that an increment updates company by company (or sector by sector), with their unique keys.
DERIVED = {
    "annual_financials": ("stock_ticker", "report_date"),
    "ttm_snapshot": ("stock_ticker",),
    "ttm_line_items": ("stock_ticker", "financial_item"),
    "current_valuation": ("stock_ticker",),
    "historical_metrics": ("stock_ticker", "report_date"),
    "liquidity_capital_structure": ("stock_ticker", "component"),
    "sector_heatmap": ("sector", "metric"),
    "yoy_growth": ("stock_ticker", "recency_rank", "metric_order"),
}
STAGED = {f"stage_{statement}_{period}": ("stock_ticker", "report_date") for statement, period in wide_statements.TABLES}
LAYERED = STAGED | DERIVED
MAX_LAYERS = 12  # after so many increments a table is written whole again, so that reading it stays cheap
KEY = "stock_ticker"


@dataclass(frozen=True)
class Landed:
    """Landed rows of one load (the whole landing on a backfill)."""

    price_bars: DataFrame
    statement_cells: DataFrame
    company_payloads: DataFrame
    ticker_list: DataFrame

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> Landed:
        landing = Landing(spark, root)
        return cls(landing.price_bars, landing.statement_cells, landing.company_payloads, landing.ticker_list)


@dataclass(frozen=True)
class Folders:
    """The refresh folders that hold a state: for each trade month the one that wrote it last, and one per statement load."""

    months: dict[dt.date | None, str]
    loads: list[str]
    layers: dict[str, list[str]] = field(default_factory=dict)  # of each table updated in parts, oldest first

    def write(self, spark: SparkSession, out: str) -> None:
        rows = [("prices", month, 0, folder) for month, folder in self.months.items()]
        rows += [("statements", None, i, folder) for i, folder in enumerate(self.loads)]
        rows += [(name, None, i, folder) for name, folders in self.layers.items() for i, folder in enumerate(folders)]
        schema = "content string, trade_month date, position int, folder string"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path_of(out, "folders"))

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> Folders:
        # A row per month, per load and per layer: bounded by the calendar.
        rows = sorted(spark.read.parquet(path_of(root, "folders")).collect(), key=lambda r: r.position)
        months = {r.trade_month: r.folder for r in rows if r.content == "prices"}
        layers = {name: [r.folder for r in rows if r.content == name] for name in LAYERED}
        return cls(months, [r.folder for r in rows if r.content == "statements"], layers)

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """A table updated in parts: of each company (or sector) the rows of the last layer that changed it."""
        base, *updates = self.layers[name]
        rows = spark.read.parquet(path_of(base, name))
        columns, schema = rows.columns, rows.schema
        for folder in updates:
            replaced = spark.read.parquet(path_of(folder, f"changes/{name}")).select(entity_of(name))
            update = spark.read.schema(schema).parquet(path_of(folder, name))
            rows = rows.join(replaced, entity_of(name), "left_anti").select(*columns).unionByName(update)
        return rows

    def read_months(self, spark: SparkSession, table: str, partition: str, only: Collection[dt.date] | None = None) -> DataFrame:
        """A table partitioned by month, each month (or ``only`` some) from the folder that wrote it last."""
        parts = []
        for folder in sorted(set(self.months.values())):
            own = [m for m, f in self.months.items() if f == folder]
            inside = F.col(partition).isin([m for m in own if m is not None and (only is None or m in only)])
            if None in own and only is None:
                inside = inside | F.col(partition).isNull()
            parts.append(spark.read.parquet(path_of(folder, table)).where(inside))
        return reduce(DataFrame.unionByName, parts)


def path_of(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def entity_of(name: str) -> str:
    """The column that says whose rows of a table belong together."""
    return LAYERED[name][0]


def merged_prices(spark: SparkSession, root: str) -> DataFrame:
    """The merged price table as of the refresh under ``root``."""
    return Folders.read(spark, root).read_months(spark, "merged/prices", MERGED_PRICE_PARTITION).select(*MERGED_PRICE_COLUMNS)


def published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A published table as of the refresh under ``root``."""
    if name == "stage_prices":
        return Folders.read(spark, root).read_months(spark, name, PRICE_PARTITION)
    if name in LAYERED:
        return Folders.read(spark, root).table(spark, name)
    return spark.read.parquet(path_of(root, name))


def _write_prices(spark: SparkSession, merged: DataFrame, out: str) -> dict[dt.date | None, str]:
    """Write months of merged and staged bars under ``out``; return the months."""
    path = path_of(out, "merged/prices")
    write_merged_prices(merged, path)
    written = spark.read.parquet(path)
    # Merged prices were written by month and ticker, so staging them by month needs no shuffle.
    write_prices_by_month(staging.stage_prices(written), path_of(out, "stage_prices"), laid_out=True)
    return {r[0]: out for r in written.select(MERGED_PRICE_PARTITION).distinct().collect()}


def rebuild(spark: SparkSession, folders: Folders, out: str, as_of: str) -> DataFrame:
    """Write every table derived from the merged ones under ``out``; return the published tables' row counts."""
    folders = Folders(folders.months, folders.loads, {name: [out] for name in LAYERED})
    folders.write(spark, out)
    staged = {"stage_prices": published(spark, out, "stage_prices").drop(PRICE_PARTITION)}
    write_table(staging.stage_profile(spark.read.parquet(path_of(out, "profile"))), path_of(out, "stage_profile"), ["stock_ticker"])
    staged["stage_profile"] = spark.read.parquet(path_of(out, "stage_profile"))
    loads = [path_of(folder, "merged") for folder in folders.loads]
    for statement, period in wide_statements.TABLES:
        spec, name = SPECS[statement], f"stage_{statement}_{period}"
        wide = wide_statements.read_table(spark, loads, statement, period)
        current = wide_statements.known_items(wide, spec, period)
        write_table(staging.stage_statement(current, spec, period), path_of(out, name), ["stock_ticker", "report_date"])
        staged[name] = spark.read.parquet(path_of(out, name))

    replace_table(statements.latest_price(staged["stage_prices"]), path_of(out, "merged/latest_prices"))
    annual = statements.annual_financials(
        staged["stage_income_annual"], staged["stage_balance_annual"], staged["stage_cash_flow_annual"], staged["stage_prices"]
    )
    write_table(annual, path_of(out, "annual_financials"), ["stock_ticker", "report_date"])
    annual = spark.read.parquet(path_of(out, "annual_financials"))
    snapshot = statements.ttm_snapshot(
        staged["stage_income_quarterly"], staged["stage_balance_quarterly"], staged["stage_cash_flow_quarterly"], staged["stage_prices"]
    )
    write_table(snapshot, path_of(out, "ttm_snapshot"), ["stock_ticker"])
    snapshot = spark.read.parquet(path_of(out, "ttm_snapshot"))
    profile = staged["stage_profile"]

    write_table(marts.ttm_line_items(snapshot), path_of(out, "ttm_line_items"), ["stock_ticker", "latest_report_date", "financial_category"])
    items = spark.read.parquet(path_of(out, "ttm_line_items"))
    write_table(marts.current_valuation(snapshot, profile), path_of(out, "current_valuation"), ["sector", "stock_ticker"])
    write_history_by_year(marts.historical_metrics(annual, profile), path_of(out, "historical_metrics"))
    write_table(marts.liquidity_capital_structure(items), path_of(out, "liquidity_capital_structure"), ["stock_ticker"])
    write_table(marts.sector_heatmap(snapshot, profile), path_of(out, "sector_heatmap"), ["sector"])
    write_table(marts.yoy_growth(annual), path_of(out, "yoy_growth"), ["stock_ticker"])
    # The checks run last, on the rebuilt tables.
    write_table(checks.quality_report(annual, snapshot, as_of), path_of(out, "quality_report"), ["table_name", "column_name"])
    return row_counts(spark, out)


def row_counts(spark: SparkSession, out: str) -> DataFrame:
    """One row per published table under ``out``: its name and row count, counted from the files."""
    parts = [
        published(spark, out, name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, _ in PUBLISHED
    ]
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def backfill_refresh(spark: SparkSession, landed: Landed, out: str, as_of: str) -> DataFrame:
    """Merge every landed row, then rebuild and check every table under ``out``."""
    universe = universe_tickers(landed.ticker_list)
    months = _write_prices(spark, ingest.merged_prices(landed.price_bars, universe), out)
    wide_statements.write_load(landed.statement_cells, universe, path_of(out, "merged"))
    replace_table(ingest.profile_dimension(landed.company_payloads, universe), path_of(out, "profile"))
    payload_rejects(landed.company_payloads).write.parquet(path_of(out, "quarantine/payloads"))
    return rebuild(spark, Folders(months, [out]), out, as_of)


def incremental_price_rows(price_bars: DataFrame) -> DataFrame:
    """Bars an incremental load applies: trade dates from one month before the fetch date (UTC) to it."""
    fetch_day = utc_date("fetched_at")
    rows = ingest.price_rows(price_bars)
    return rows.filter(F.col("trade_date").between(F.add_months(fetch_day, -1), fetch_day))


def _of(rows: DataFrame, entities: DataFrame) -> DataFrame:
    """The rows of these companies or sectors."""
    return rows.join(entities, entities.columns, "left_semi").select(*rows.columns)


def _all_of(*companies: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, (c.select(KEY) for c in companies)).distinct()


@dataclass
class Update:
    """Applies one increment to the tables that are updated in parts."""

    spark: SparkSession
    folders: Folders
    out: str

    def table(self, name: str) -> DataFrame:
        return self.folders.table(self.spark, name)

    def apply(self, name: str, candidates: DataFrame, rows: DataFrame) -> DataFrame:
        """Replace the rows of those ``candidates`` whose newly computed ``rows`` differ; return these companies or sectors."""
        entity, path, current = entity_of(name), path_of(self.out, name), self.table(name)
        candidates = candidates.select(entity)
        kept = [c for c in current.columns if c != HISTORY_PARTITION]
        rows = stored(rows.select(*kept), name)
        changes_path = path_of(self.out, f"changes/{name}")
        differences(_of(current, candidates).select(*kept), rows, LAYERED[name], entity).write.parquet(changes_path)
        changed = self.spark.read.parquet(changes_path).select(entity)
        if changed.isEmpty():
            return changed
        rows, layers = _of(rows, changed), [*self.folders.layers[name], self.out]
        if len(layers) > MAX_LAYERS:
            rows, layers = current.join(changed, entity, "left_anti").select(*kept).unionByName(rows), [self.out]
        if name == "historical_metrics":
            write_history_by_year(rows, path)
        else:
            write_table(rows, path, dict(PUBLISHED)[name])
        self.folders.layers[name] = layers
        return changed


def _update_derived(update: Update, loaded: DataFrame, bars: DataFrame, latest: DataFrame, repriced: DataFrame, old_profile: DataFrame) -> None:
    """Carry changed statements, ``bars``, latest prices and profiles through the derived tables.

    Companies go on from table to table only while their figures differ.  A
    company's own figures need its own rows alone; the benchmarks beside them
    need all companies of the sectors that it is in or has left.
    """
    spark, folders, table = update.spark, update.folders, update.table

    def restage(kind: tuple[str, str]) -> DataFrame:
        statement, period = kind
        spec = SPECS[statement]
        wide = wide_statements.read_table(spark, [path_of(f, "merged") for f in folders.loads], statement, period, loaded)
        rows = staging.stage_statement(wide_statements.known_items(wide, spec, period), spec, period)
        return update.apply(f"stage_{statement}_{period}", loaded.withColumnRenamed("ticker", KEY), rows)

    with ThreadPoolExecutor(len(wide_statements.TABLES)) as pool:  # the six tables don't depend on each other
        staged = dict(zip(STAGED, pool.map(restage, wide_statements.TABLES)))
    changed_in = lambda period: [staged[f"stage_{statement}_{period}"] for statement in SPECS]
    statements_of = lambda companies, period: [_of(table(f"stage_{statement}_{period}"), companies) for statement in SPECS]

    # An annual report takes its price from the week after it.
    weeks = forward_dates(_of(table("stage_income_annual"), _all_of(bars)), KEY, "report_date", "measurement_date")
    companies = stored(_all_of(*changed_in("annual"), _of(bars, weeks)), "annual-companies")
    reports = statements_of(companies, "annual")
    weeks = forward_dates(reports[0], KEY, "report_date", "measurement_date")
    months = {r[0] for r in weeks.select(F.trunc("measurement_date", "month")).distinct().collect()}  # bounded by the calendar
    prices = _of(folders.read_months(spark, "stage_prices", PRICE_PARTITION, months), companies)
    annual = update.apply("annual_financials", companies, statements.annual_financials(*reports, prices))
    update.apply("yoy_growth", annual, marts.yoy_growth(_of(table("annual_financials"), annual)))

    companies = stored(_all_of(*changed_in("quarterly"), repriced), "snapshot-companies")
    snapshot = update.apply("ttm_snapshot", companies, statements.ttm_snapshot(*statements_of(companies, "quarterly"), latest))
    items = marts.ttm_line_items(_of(table("ttm_snapshot"), snapshot))
    update.apply("ttm_line_items", snapshot, items)
    update.apply("liquidity_capital_structure", snapshot, marts.liquidity_capital_structure(items))

    profile = spark.read.parquet(path_of(update.out, "stage_profile"))
    used = [KEY, "sector", "employee_count"]
    reprofiled = stored(differences(old_profile.select(*used), profile.select(*used), [KEY], KEY), "changed-profiles")
    companies = _all_of(annual, reprofiled)
    update.apply("historical_metrics", companies, marts.historical_metrics(_of(table("annual_financials"), companies), profile))

    companies = _all_of(snapshot, reprofiled)
    sectors = reduce(DataFrame.unionByName, (companies.join(p, KEY, "left").select("sector") for p in (old_profile, profile)))
    sectors = stored(sectors.distinct(), "changed-sectors")
    placed = table("ttm_snapshot").join(profile.select(KEY, "sector"), KEY, "left")
    peers = stored(placed.join(sectors, placed["sector"].eqNullSafe(sectors["sector"]), "left_semi").drop("sector"), "peers")
    update.apply("current_valuation", _all_of(peers, companies), marts.current_valuation(peers, profile))
    update.apply("sector_heatmap", sectors.where("sector is not null"), marts.sector_heatmap(peers, profile))


def incremental_refresh(spark: SparkSession, state_root: str, increment: Landed, out: str, as_of: str) -> DataFrame:
    """Apply one incremental load to the state under ``state_root``; write what changes under ``out``.

    Bars outside their fetch's one-month window and statement cells other
    than each fetch's newest period are not applied.  Only the months that the
    load has bars of are merged and written.  A statement report is replaced
    whole when the load holds a later fetch of it.  Profiles are replaced by
    the load's latest ones.  Derived tables are computed again only for
    companies, and benchmarks only for sectors, that any of this affects; the
    checks then run on the whole updated tables.  Applying a load again
    changes nothing.

    Returns the resulting merged price table; :func:`refresh_changes` lists
    whose derived figures changed.
    """
    state = Folders.read(spark, state_root)
    universe = universe_tickers(increment.ticker_list)

    values = [c for c in MERGED_PRICE_COLUMNS if c not in PRICE_KEYS]
    bars = incremental_price_rows(restrict_to_universe(increment.price_bars, universe))
    bars = stored(latest_per_key(bars, PRICE_KEYS, "fetched_at", values), "new-prices")
    # Bounded by the calendar.
    touched = {r[0] for r in bars.select(F.trunc("trade_date", "month")).distinct().collect()}
    months = dict(state.months)
    current = state.read_months(spark, "merged/prices", MERGED_PRICE_PARTITION, touched).select(*MERGED_PRICE_COLUMNS)
    if touched:
        months |= _write_prices(spark, merge_latest(current, bars, PRICE_KEYS, "fetched_at"), out)
    before = current.select(*PRICE_KEYS, F.col("close").alias("old_close"), F.col("fetched_at").alias("replaced"))
    bars = bars.join(before, PRICE_KEYS, "left").where("replaced is null or (fetched_at > replaced and not close <=> old_close)")
    bars = stored(bars.select(F.col("ticker").alias(KEY), F.col("trade_date").alias("measurement_date"), F.col("close").alias("close_price")), "changed-prices")

    old_latest = spark.read.parquet(path_of(state_root, "merged/latest_prices"))
    latest = old_latest.select(KEY, F.col("latest_price_date").alias("measurement_date"), F.col("current_price").alias("close_price"))
    both = latest.withColumn("fresh", F.lit(0)).unionByName(bars.withColumn("fresh", F.lit(1)))
    latest = first_per_group(both, [KEY], [F.col("measurement_date").desc(), F.col("fresh").desc()]).drop("fresh")
    replace_table(statements.latest_price(latest), path_of(out, "merged/latest_prices"))
    new_latest = spark.read.parquet(path_of(out, "merged/latest_prices"))
    repriced = differences(old_latest, new_latest, [KEY], KEY)

    cells = ingest.statement_load_window(increment.statement_cells, backfill=False)
    wide_statements.write_load(cells, universe, path_of(out, "merged"))
    loaded = stored(restrict_to_universe(increment.statement_cells, universe).select("ticker").distinct(), "loaded-companies")

    if increment.company_payloads.isEmpty():
        profile = spark.read.parquet(path_of(state_root, "profile"))
    else:
        profile = ingest.profile_dimension(increment.company_payloads, universe)
    replace_table(profile, path_of(out, "profile"))
    write_table(staging.stage_profile(spark.read.parquet(path_of(out, "profile"))), path_of(out, "stage_profile"), [KEY])
    # Rejects that the quarantine already holds aren't added again when an increment is repeated.
    rejects = spark.read.parquet(path_of(state_root, "quarantine/payloads"))
    fresh = payload_rejects(increment.company_payloads).select(*rejects.columns)
    rejects.unionByName(fresh.exceptAll(rejects)).write.parquet(path_of(out, "quarantine/payloads"))

    update = Update(spark, Folders(months, [*state.loads, out], dict(state.layers)), out)
    _update_derived(update, loaded, bars, latest, repriced, spark.read.parquet(path_of(state_root, "stage_profile")))
    report = checks.quality_report(update.table("annual_financials"), update.table("ttm_snapshot"), as_of)
    write_table(report, path_of(out, "quality_report"), dict(PUBLISHED)["quality_report"])
    update.folders.write(spark, out)
    return merged_prices(spark, out)


def refresh_changes(spark: SparkSession, root: str) -> DataFrame:
    """Whose derived figures the incremental refresh under ``root`` added, changed or removed, by table."""
    parts = [
        spark.read.parquet(path_of(root, f"changes/{name}")).select(
            F.lit(name).alias("table_name"), F.col(entity_of(name)).alias("entity"), "added", "changed", "removed"
        )
        for name in DERIVED
    ]
    return reduce(DataFrame.unionByName, parts)
