"""The warehouse as it was known at each month end.

A landed row counts from the month end after its fetch until a later fetch
replaces it.  So each month's winning fetch of a key is taken once, holds for
the months up to the next one, and is repeated for these.  From there on
``(month end, ticker)`` takes the ticker's place as the company's key, and the
sector's name goes with its month end too: the plans for current figures then
give every month's at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions.dates import utc_date
from finlake.operators.pivot import pivot_winning_fetch
from finlake.operators.ranking import first_per_group
from finlake.plans import ingest, marts, staging, statements
from finlake.schemas import SPECS, StatementSpec
from finlake.session import stored
from finlake.sources.universe import restrict_to_universe

KEY = "stock_ticker"


def _company(name: str) -> Column:
    """A company at a month end."""
    return F.struct("known_on", "ticker").alias(name)


class MonthEnds:
    """The month ends from the first to the last price fetch."""

    def __init__(self, price_bars: DataFrame):
        day = F.last_day(utc_date("fetched_at"))
        self.first, self.last = price_bars.agg(F.min(day), F.max(day)).first()

    def known_from(self, landed: DataFrame) -> DataFrame:
        """``landed`` with the first month end that each row was known at; rows fetched after the last one go."""
        month_end = F.greatest(F.last_day(utc_date("fetched_at")), F.lit(self.first))
        return landed.withColumn("known_from", month_end).where(F.col("known_from") <= F.lit(self.last))

    def repeated(self, versions: DataFrame, keys: list[str]) -> DataFrame:
        """Each version of a key once for every month end (``known_on``) until the next version."""
        following = F.lead("known_from").over(Window.partitionBy(*keys).orderBy("known_from"))
        versions = versions.withColumn("following", following)
        until = F.coalesce(F.add_months("following", -1), F.lit(self.last))
        # From the first of a month, so that short months don't shift the days after them.
        months = F.sequence(F.trunc("known_from", "month"), F.trunc(until, "month"), F.expr("interval 1 month"))
        return versions.withColumn("month", F.explode(months)).withColumn("known_on", F.last_day("month"))


def statements_as_known(cells: DataFrame, universe: DataFrame, months: MonthEnds, spec: StatementSpec, period: str) -> DataFrame:
    """Staged statements of one kind at every month end, keyed by ``(known_on, ticker)``."""
    own = cells.where((F.col("statement") == spec.statement) & (F.col("period") == period))
    rows = ingest.statement_rows(months.known_from(restrict_to_universe(own, universe)), "known_from")
    keys = [*ingest.REPORT_KEYS, "known_from"]
    versions = pivot_winning_fetch(rows, keys, "column_name", "value", "fetched_at", spec.merged_columns, carry=["load_id"])
    merged = months.repeated(versions, ingest.REPORT_KEYS)
    return staging.stage_statement(merged.withColumn("ticker", _company("ticker")), spec, period)


def latest_prices_as_known(price_bars: DataFrame, universe: DataFrame, months: MonthEnds) -> DataFrame:
    """The newest bar of each company that was known at every month end."""
    rows = months.known_from(restrict_to_universe(price_bars, universe))
    bars = ingest.price_rows(rows, "known_from").where("trade_date is not null")
    newest = [F.col("trade_date").desc(), F.col("fetched_at").desc()]
    # A month's newest bar stays the newest until a month brings a newer one, or the same day fetched again.
    monthly = first_per_group(bars, ["ticker", "known_from"], newest)
    so_far = F.max(F.struct("trade_date", "fetched_at", "close")).over(Window.partitionBy("ticker").orderBy("known_from"))
    known = months.repeated(monthly.select("ticker", "known_from", so_far.alias("bar")), ["ticker"])
    return known.select(_company(KEY), F.col("bar.trade_date").alias("measurement_date"), F.col("bar.close").alias("close_price"))


def profiles_as_known(payloads: DataFrame, universe: DataFrame, months: MonthEnds) -> DataFrame:
    """Sector and employees of each company in the profile load that was the latest at every month end."""
    payloads = months.known_from(payloads)
    monthly = payloads.groupBy("known_from").agg(F.max(F.struct("fetched_at", "load_id")).alias("latest"))
    # One row per month end: bounded by the calendar.
    loads = months.repeated(monthly.withColumn("all", F.lit(0)), ["all"]).select("known_on", F.col("latest.load_id").alias("load_id"))
    rows = ingest.profile_rows(restrict_to_universe(payloads, universe), "fetched_at", "known_from")
    rows = rows.select("ticker", "sector", F.col("full_time_employees").alias("employee_count"), "load_id", "fetched_at", "known_from")
    rows = rows.join(loads, "load_id").where("known_from <= known_on")
    return first_per_group(rows, ["ticker", "known_on"], [F.col("fetched_at").desc()]).withColumn(KEY, _company(KEY))


def valuation_as_known(price_bars: DataFrame, cells: DataFrame, payloads: DataFrame, universe: DataFrame) -> DataFrame:
    """Current valuation and sector benchmarks at every month end, from only what had been fetched by then.

    Month ends (``known_on``, UTC) run from the first price fetch to the last,
    also where a month brought nothing new.
    """
    months = MonthEnds(price_bars)
    quarterly = [statements_as_known(cells, universe, months, spec, "quarterly") for spec in SPECS.values()]
    snapshot = stored(statements.ttm_snapshot(*quarterly, latest_prices_as_known(price_bars, universe, months)), "known-snapshots")
    profile = profiles_as_known(payloads, universe, months).select(KEY, "sector", "employee_count")
    # Every company gets a profile, so that those without a sector are compared within their month end too.
    profile = snapshot.select(KEY).join(profile, KEY, "left")
    profile = profile.withColumn("sector", F.struct(F.col(f"{KEY}.known_on"), F.col("sector").alias("name")))
    valued = marts.current_valuation(snapshot, profile)
    plain = {KEY: F.col(f"{KEY}.ticker").alias(KEY), "sector": F.col("sector.name").alias("sector")}
    return valued.select(F.col(f"{KEY}.known_on").alias("known_on"), *(plain.get(c, F.col(c)) for c in valued.columns))
