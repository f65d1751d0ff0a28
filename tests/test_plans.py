"""Plan shape: no Python UDFs or Cartesian products, pushed filters, one scan per unpivot."""

import pytest
from support import data_dir

from finlake import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["current_valuation", "historical_metrics", "sector_heatmap", "liquidity_capital_structure", "quality_report", "select_universe", "statement_schema_catalog"])
def test_no_python_udf_or_cartesian_product(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_statement_filter_reaches_the_scan(spark):
    plan = plan_of(jobs.income_statements_merged(spark, data_dir("sf0.001")))
    assert "EqualTo(statement,income)" in plan


def test_unpivot_scans_the_snapshot_inputs_once_per_statement(spark):
    plan = plan_of(jobs.ttm_line_items(spark, data_dir("sf0.001")))
    # Quarterly statements (3 merges) and prices, each read once; no union of 21 branches.
    assert plan.count("statement_cells.parquet") <= 3 and "Union" not in plan


def test_price_scan_reads_only_needed_columns(spark):
    plan = plan_of(jobs.latest_price(spark, data_dir("sf0.001")))
    # Unused merged columns are pruned from the aggregate and from the scan.
    assert "ReadSchema: struct<ticker:string,date:string,close:double,fetched_at:timestamp>" in plan


def test_latest_price_scans_the_bars_once(spark):
    assert plan_of(jobs.latest_price(spark, data_dir("sf0.001"))).count("price_bars.parquet") == 1


def test_annual_reports_scan_each_statement_once(spark):
    # Annual financials start from these rows.
    assert plan_of(jobs.align_annual_statements(spark, data_dir("sf0.001"))).count("statement_cells.parquet") <= 3


def test_price_window_reaches_the_scan(spark):
    plan = plan_of(jobs.price_load_window(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(date,2024-11-30)" in plan and "LessThan(date,2025-01-01)" in plan


def test_partitioned_writes_split_a_busy_month_over_tasks(spark):
    from pyspark.sql import functions as F

    from finlake.sources.sinks import partitioned_layout

    staged = jobs.stage_prices(spark, data_dir("sf0.001"))
    layout = partitioned_layout(staged, "price_month", F.trunc("measurement_date", "month"), ["stock_ticker", "measurement_date"])
    plan = plan_of(layout)
    # Range partitioning on the month and the keys, not a hash of the month alone.
    assert "rangepartitioning(price_month" in plan and "stock_ticker" in plan.split("rangepartitioning(")[1][:200]
    assert "hashpartitioning(price_month" not in plan
