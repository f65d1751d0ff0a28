"""The eleven bound data-quality checks on the annual and snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.operators.quality import (
    Check,
    check_non_negative,
    check_not_null,
    check_product,
    count_failures,
    day_gap,
    gap_failures,
    non_negative_failures,
    not_null_failures,
    product_failures,
)

ANNUAL = "annual_financials"
SNAPSHOT = "ttm_snapshot"
KEY = "stock_ticker"
MAX_PRICE_GAP_DAYS = 7
MAX_PRICE_AGE_DAYS = 14
TOLERANCE = 0.01


def non_negative(annual: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Negative share counts, revenues and prices in the annual and snapshot tables."""
    parts = [check_non_negative(annual, ANNUAL, "shares_outstanding", KEY, "report_date")]
    for col in ("ttm_total_revenue", "shares_outstanding", "current_price"):
        parts.append(check_non_negative(snapshot, SNAPSHOT, col, KEY, "latest_report_date"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def calculation_integrity(annual: DataFrame, snapshot: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Market caps that differ from shares times price by more than ``tolerance``."""
    a = check_product(annual, ANNUAL, "historical_market_cap", "shares_outstanding", "close_price", KEY, "report_date", tolerance)
    s = check_product(snapshot, SNAPSHOT, "current_market_cap", "shares_outstanding", "current_price", KEY, "latest_report_date", tolerance)
    return a.unionByName(s)


def max_date_gap(annual: DataFrame, max_days: int = MAX_PRICE_GAP_DAYS) -> DataFrame:
    """Annual rows whose matched price date is before the report date or more than ``max_days`` after."""
    fails = gap_failures(F.col("measurement_date"), F.col("report_date"), max_days)
    return annual.filter(fails).select(
        KEY, "report_date", "measurement_date", day_gap(F.col("measurement_date"), F.col("report_date")).alias("gap_days")
    )


def is_recent(snapshot: DataFrame, as_of: str, max_days: int = MAX_PRICE_AGE_DAYS) -> DataFrame:
    """Companies whose latest price is in the future or older than ``max_days`` at ``as_of``."""
    as_of_date = F.to_date(F.lit(as_of))
    fails = gap_failures(as_of_date, F.col("latest_price_date"), max_days)
    return snapshot.filter(fails).select(KEY, "latest_price_date", day_gap(as_of_date, F.col("latest_price_date")).alias("age_days"))


def not_null(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows missing a market cap, share count or price date."""
    cols = ("current_market_cap", "shares_outstanding", "latest_price_date")
    parts = [check_not_null(snapshot, SNAPSHOT, c, KEY, "latest_report_date") for c in cols]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quality_report(annual: DataFrame, snapshot: DataFrame, as_of: str) -> DataFrame:
    """Failure counts of all eleven bound checks; a check that finds nothing reports 0."""
    c = F.col
    as_of_date = F.to_date(F.lit(as_of))
    annual_checks = [
        Check(ANNUAL, "measurement_date", "date_gap", gap_failures(c("measurement_date"), c("report_date"), MAX_PRICE_GAP_DAYS)),
        Check(ANNUAL, "historical_market_cap", "product", product_failures(c("historical_market_cap"), c("shares_outstanding"), c("close_price"), TOLERANCE)),
        Check(ANNUAL, "shares_outstanding", "non_negative", non_negative_failures(c("shares_outstanding"))),
    ]
    snapshot_checks = [
        Check(SNAPSHOT, "current_market_cap", "not_null", not_null_failures(c("current_market_cap"))),
        Check(SNAPSHOT, "current_market_cap", "product", product_failures(c("current_market_cap"), c("shares_outstanding"), c("current_price"), TOLERANCE)),
        Check(SNAPSHOT, "ttm_total_revenue", "non_negative", non_negative_failures(c("ttm_total_revenue"))),
        Check(SNAPSHOT, "shares_outstanding", "non_negative", non_negative_failures(c("shares_outstanding"))),
        Check(SNAPSHOT, "shares_outstanding", "not_null", not_null_failures(c("shares_outstanding"))),
        Check(SNAPSHOT, "current_price", "non_negative", non_negative_failures(c("current_price"))),
        Check(SNAPSHOT, "latest_price_date", "not_null", not_null_failures(c("latest_price_date"))),
        Check(SNAPSHOT, "latest_price_date", "recent", gap_failures(as_of_date, c("latest_price_date"), MAX_PRICE_AGE_DAYS)),
    ]
    return count_failures(annual, annual_checks).unionByName(count_failures(snapshot, snapshot_checks))
