"""Staging: typed, renamed tables the derived tables are built from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.schemas import PRICE_STAGING, PROFILE_STAGING, StatementSpec


def stage_prices(merged: DataFrame) -> DataFrame:
    """Merged bars with the warehouse's column names; no row is dropped."""
    return merged.select(*[F.col(src).alias(dst) for src, dst in PRICE_STAGING])


def stage_profile(profile: DataFrame) -> DataFrame:
    """The profile dimension with the warehouse's column names."""
    return profile.select(*[F.col(src).alias(dst) for src, dst in PROFILE_STAGING])


def stage_statement(merged: DataFrame, spec: StatementSpec, period: str) -> DataFrame:
    """One period of a merged statement, tagged, renamed, without reports lacking the required measure."""
    rows = merged.filter((F.col("period") == period) & F.col(spec.required).isNotNull())
    return rows.select(
        F.col("ticker").alias("stock_ticker"),
        F.lit(period).alias("report_type"),
        "report_date",
        *[F.col(src).cast("double").alias(dst) for src, dst in spec.items],
        "load_id",
    )
