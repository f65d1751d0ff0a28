"""How share prices moved, and how dear companies were, over their history.

Both tables start from bars on today's share basis.  A company has one bar
per trading day, so windows over a company are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions.dates import utc_date
from finlake.functions.ratios import safe_divide
from finlake.operators.asof import asof_join
from finlake.operators.peers import attach_by_group, group_benchmarks
from finlake.plans.splits import current_splits
from finlake.session import materialize

KEY = "stock_ticker"
PERIOD_MONTHS = (1, 12, 48)


def daily_valuation_history(adjusted: DataFrame, aligned: DataFrame, income: DataFrame, stock_splits: DataFrame) -> DataFrame:
    """Each bar valued by the company's latest annual report up to that day.

    ``aligned`` holds the annual reports, ``income`` the merged income
    statements that tell when a report was fetched.  Share counts and
    per-share figures of a report are on the basis of its fetch, so the price
    is taken back to that basis by the splits since.  A company's reports (one
    a year) travel as one array: bars are joined once and never multiplied.
    """
    fetched = income.where("period = 'annual'").select(F.col("ticker").alias(KEY), "report_date", utc_date("fetched_at").alias("fetch_day"))
    splits = current_splits(stock_splits).withColumnRenamed("ticker", KEY)
    reports = aligned.select(KEY, "report_date", "shares_outstanding", "eps", "total_revenue", "operating_cash_flow").join(
        fetched, [KEY, "report_date"]
    )
    since = splits.groupBy(KEY).agg(F.collect_list(F.struct("ex_date", "ratio")).alias("splits"))
    later = F.filter("splits", lambda s: s["ex_date"] > F.col("fetch_day"))
    basis = F.coalesce(F.aggregate(later, F.lit(1.0), lambda product, s: product * s["ratio"]), F.lit(1.0))
    report = F.struct("report_date", "shares_outstanding", "eps", "total_revenue", "operating_cash_flow", basis.alias("basis"))
    by_company = reports.join(since, KEY, "left").groupBy(KEY).agg(F.collect_list(report).alias("reports"))

    known = F.filter("reports", lambda r: r["report_date"] <= F.col("measurement_date"))
    bars = adjusted.select(KEY, "measurement_date", "close_price").join(by_company, KEY, "left")
    bars = bars.withColumn("r", F.array_max(known)).withColumn("p", F.col("close_price") * F.col("r.basis"))
    price, shares = F.col("p"), F.col("r.shares_outstanding")
    return bars.select(
        KEY,
        "measurement_date",
        "close_price",
        "r.report_date",
        (shares * price).alias("market_cap"),
        safe_divide(price, F.col("r.eps")).alias("pe_ratio"),
        safe_divide(price, safe_divide(F.col("r.total_revenue"), shares)).alias("ps_ratio"),
        safe_divide(price, safe_divide(F.col("r.operating_cash_flow"), shares)).alias("pcf_ratio"),
    )


def price_returns(adjusted: DataFrame) -> DataFrame:
    """Return, volatility and deepest fall per company over each of the last 1, 12 and 48 months.

    A period starts at the latest bar on or before the newest bar's day that
    many months earlier.  A company without such a bar keeps its row, with
    NULL figures.
    """
    company = Window.partitionBy(KEY)
    by_day = company.orderBy("day")
    bars = adjusted.where("close_price > 0").select(KEY, F.col("measurement_date").alias("day"), F.col("close_price").alias("close"))
    # The periods' columns stand side by side: a bar is never multiplied, and one sort by company and day serves all windows.
    bars = bars.withColumn("step", F.col("close") / F.lag("close").over(by_day) - 1).withColumn("last_date", F.max("day").over(company))
    before = {m: F.when(F.col("day") <= F.add_months("last_date", -m), F.col("day")) for m in PERIOD_MONTHS}
    bars = bars.withColumns({f"start_{m}": F.max(day).over(company) for m, day in before.items()})
    bars = bars.withColumns({f"peak_{m}": F.max(F.when(F.col("day") >= F.col(f"start_{m}"), F.col("close"))).over(by_day) for m in PERIOD_MONTHS})
    last = F.max(F.when(F.col("day") == F.col("last_date"), F.col("close")))

    def period(months: int) -> Column:
        start = F.col(f"start_{months}")
        first = F.max(F.when(F.col("day") == start, F.col("close")))
        return F.struct(
            F.lit(months).cast("bigint").alias("months"),
            F.max(start).alias("start_date"),
            F.max("last_date").alias("last_date"),
            (last / first - 1).alias("price_return"),
            F.stddev_samp(F.when(F.col("day") > start, F.col("step"))).alias("volatility"),
            F.max(F.when(F.col("day") >= start, 1 - F.col("close") / F.col(f"peak_{months}"))).alias("max_drawdown"),
        )

    periods = bars.groupBy(KEY).agg(F.array(*map(period, PERIOD_MONTHS)).alias("periods"))
    return periods.select(KEY, F.inline("periods"))


def price_performance(adjusted: DataFrame, profile: DataFrame) -> DataFrame:
    """:func:`price_returns` with each company's sector and that sector's median return over the same months."""
    rows = price_returns(adjusted).join(profile.select(KEY, "sector"), KEY, "left")
    # Read twice below, and three rows per company: written once.
    rows = materialize(rows.withColumn("peers", F.struct("months", "sector")))
    medians = group_benchmarks(rows, "peers", medians=[("sector_median_return", "price_return")])
    return attach_by_group(rows, medians, "peers").select(
        KEY, "months", "sector", "start_date", "last_date", "price_return", "volatility", "max_drawdown", "sector_median_return"
    )


def report_price_moves(income_annual: DataFrame, prices: DataFrame) -> DataFrame:
    """The last close on or before each annual report date, the first one after it, and the change between them.

    However long a share wasn't traded or fetched, the nearest closes count.
    """
    closes = prices.where("close_price is not null").select(KEY, F.col("measurement_date").alias("day"), "close_price")
    reports = income_annual.select(KEY, "report_date", F.date_add("report_date", 1).alias("next_day"))
    before = closes.select(KEY, F.col("day").alias("date_before"), F.col("close_price").alias("price_before"))
    after = closes.select(KEY, F.col("day").alias("date_after"), F.col("close_price").alias("price_after"))
    moves = asof_join(reports, before, KEY, "report_date", "date_before", "price_before")
    moves = asof_join(moves, after, KEY, "next_day", "date_after", "price_after", backward=False)
    change = safe_divide(F.col("price_after") - F.col("price_before"), F.col("price_before"))
    return moves.drop("next_day").withColumn("change", change)
