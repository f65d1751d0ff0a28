"""The refresh job: repeatable backfill and idempotent increments."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from support import data_dir

from finlake.plans import refresh, wide_statements

CUTOFF_MICROS = int(dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def _split(landed, before):
    cutoff = F.timestamp_micros(F.lit(CUTOFF_MICROS))

    def part(df):
        return df.filter(F.col("fetched_at") < cutoff) if before else df.filter(F.col("fetched_at") >= cutoff)

    return refresh.Landed(part(landed.price_bars), part(landed.statement_cells), part(landed.company_payloads), landed.ticker_list)


@pytest.fixture(scope="module")
def state(spark, tmp_path_factory):
    """A backfill of what was fetched before the cutoff."""
    root = tmp_path_factory.mktemp("backfill") / "state"
    refresh.backfill_refresh(spark, _split(refresh.Landed.from_root(spark, data_dir("sf0.001")), True), str(root), "2025-01-06")
    return str(root)


def _table(spark, root, name):
    return sorted(refresh.published(spark, root, name).collect(), key=str)


def _statements(spark, root):
    loads = [refresh.path_of(folder, "merged") for folder in refresh.Folders.read(spark, root).loads]
    return sorted(wide_statements.statement_values(spark, loads).collect())


def test_backfill_twice_writes_identical_tables(spark, tmp_path):
    landed = refresh.Landed.from_root(spark, data_dir("sf0.001"))
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    counts_a = {r["table_name"]: r["row_count"] for r in refresh.backfill_refresh(spark, landed, a, "2025-01-06").collect()}
    refresh.backfill_refresh(spark, landed, b, "2025-01-06")
    assert len(counts_a) == 17 and counts_a["quality_report"] == 11
    for name in ("annual_financials", "current_valuation", "yoy_growth", "quality_report", "stage_prices"):
        assert _table(spark, a, name) == _table(spark, b, name)
    assert sorted(refresh.merged_prices(spark, a).collect()) == sorted(refresh.merged_prices(spark, b).collect())


def test_increment_applied_twice_changes_nothing(spark, tmp_path, state):
    landed = refresh.Landed.from_root(spark, data_dir("sf0.001"))
    once, twice = (str(tmp_path / x) for x in ("once", "twice"))
    files = {p: p.stat().st_mtime_ns for p in Path(state).rglob("*")}
    increment = _split(landed, False)
    first = refresh.incremental_refresh(spark, state, increment, once, "2025-01-06")
    second = refresh.incremental_refresh(spark, once, increment, twice, "2025-01-06")
    assert sorted(first.collect()) == sorted(second.collect())
    assert refresh.refresh_changes(spark, once).count() > 0 == refresh.refresh_changes(spark, twice).count()
    assert _statements(spark, once) == _statements(spark, twice) != _statements(spark, state)
    for name in ("profile", "quarantine/payloads", *(name for name, _ in refresh.PUBLISHED)):
        assert _table(spark, once, name) == _table(spark, twice, name)

    # Only months that the load has bars of are written; the earlier state stays as it was.
    written = {p.name for p in (tmp_path / "once" / "merged" / "prices").glob("trade_month=*")}
    held = {p.name for p in (Path(state) / "merged" / "prices").glob("trade_month=*")}
    assert written and min(written) >= "trade_month=2024-06-01" and len(held - written) > 12
    assert {p.name for p in (tmp_path / "once" / "stage_prices").glob("price_month=*")} == {p.replace("trade", "price") for p in written}
    assert files == {p: p.stat().st_mtime_ns for p in Path(state).rglob("*")}


def _rounded(rows):
    return sorted((tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row) for row in rows), key=str)


def _rebuilt(spark, root, out):
    """All tables derived anew from the merged state under ``root``."""
    state = refresh.Folders.read(spark, root)
    profile = spark.read.parquet(refresh.path_of(root, "profile"))
    profile.write.parquet(refresh.path_of(out, "profile"))
    refresh.rebuild(spark, state, out, "2025-01-06")
    return out


def test_increments_equal_a_full_rebuild_and_touch_only_what_they_affect(spark, tmp_path, state):
    landed = refresh.Landed.from_root(spark, data_dir("sf0.001"))
    later = _split(landed, False)
    companies = refresh.published(spark, state, "current_valuation").select("stock_ticker", "sector").collect()
    fetched = {r.ticker for r in later.price_bars.select("ticker").distinct().collect()}
    one, sector = sorted((r.stock_ticker, r.sector) for r in companies if r.sector and r.stock_ticker in fetched)[0]
    peers = {r.stock_ticker for r in companies if r.sector == sector}
    # First the prices and statements of one company, then everything.
    increments = [(F.col("ticker") == one, F.lit(False)), (F.lit(True), F.lit(True))]
    for i, (companies_loaded, profiles_loaded) in enumerate(increments):
        step = str(tmp_path / f"step{i}")
        load = refresh.Landed(
            later.price_bars.where(companies_loaded),
            later.statement_cells.where(companies_loaded),
            later.company_payloads.where(profiles_loaded),
            landed.ticker_list,
        )
        refresh.incremental_refresh(spark, state, load, step, "2025-01-06")
        full = _rebuilt(spark, step, str(tmp_path / f"full{i}"))
        for name in (*refresh.LAYERED, "quality_report"):
            assert _rounded(refresh.published(spark, step, name).collect()) == _rounded(refresh.published(spark, full, name).collect()), name
        changes = refresh.refresh_changes(spark, step).collect()
        assert changes and all(r.added + r.changed + r.removed > 0 for r in changes)
        if i == 0:
            assert {r.entity for r in changes if r.table_name == "sector_heatmap"} <= {sector}
            assert {r.entity for r in changes if r.table_name == "current_valuation"} <= peers
            assert {r.entity for r in changes if r.table_name not in ("sector_heatmap", "current_valuation")} == {one}
            written = spark.read.parquet(f"{step}/current_valuation").select("stock_ticker").collect()
            assert {r.stock_ticker for r in written} <= peers
        state = step
