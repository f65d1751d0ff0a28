"""File-arrival merges: late files, re-delivered files, restarts and replayed batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from finlake.plans import ingest
from finlake.schemas import SPECS
from finlake.sources.universe import universe_tickers
from finlake.streaming import merge as stream

UTC = dt.timezone.utc
BAR_SCHEMA = "ticker string, date string, open double, high double, low double, close double, volume bigint, load_id string, fetched_at timestamp"
CELL_SCHEMA = "ticker string, statement string, period string, report_date timestamp_ntz, line_item string, value double, load_id string, fetched_at timestamp"


def t(day):
    return dt.datetime(2024, 1, day, tzinfo=UTC)


def bars(spark, rows):
    return spark.createDataFrame([(k, d, v, v, v, v, 1, f"L{f.day}", f) for k, d, v, f in rows], BAR_SCHEMA)


def test_price_stream_equals_batch_merge_across_runs(spark, tmp_path):
    universe = universe_tickers(spark.createDataFrame([(1, "A")], "line_no bigint, ticker string"))
    first = bars(spark, [("A", "2024-01-02", 1.0, t(3)), ("A", "2024-01-03", 1.0, t(3)), ("B", "2024-01-02", 9.0, t(3))])
    newest = bars(spark, [("A", "2024-01-02", 3.0, t(20)), ("A", "2024-02-01", 3.0, t(20))])
    late_older = bars(spark, [("A", "2024-01-02", 2.0, t(10)), ("A", "2024-01-03", 2.0, t(10))])
    source, table, ckpt = (str(tmp_path / x) for x in ("landing", "table", "checkpoint"))
    for arrivals in ([first], [newest, first], [late_older]):
        for df in arrivals:
            df.write.mode("append").parquet(source)
        stream.price_stream_merge(spark, source, table, ckpt, universe)
    got = {(r["trade_date"].isoformat(), r["close"]) for r in stream.read_price_table(spark, table).collect()}
    assert got == {("2024-01-02", 3.0), ("2024-01-03", 2.0), ("2024-02-01", 3.0)}
    batch = ingest.merged_prices(first.unionByName(newest).unionByName(late_older), universe)
    assert sorted(stream.read_price_table(spark, table).collect()) == sorted(batch.collect())


def test_replayed_batch_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = ingest.price_rows(bars(spark, [("A", "2024-01-02", 1.0, t(3))])).withColumn(stream.PRICE_PART, F.trunc("trade_date", "month"))

    def keep_latest(current, batch):
        from finlake.operators.merge import latest_per_key

        return latest_per_key(current.unionByName(batch), ["ticker", "trade_date", stream.PRICE_PART], "fetched_at",
                              ["open", "high", "low", "close", "volume", "load_id", "fetched_at"])

    stream._merge_into_partitions(rows, 0, table, str(tmp_path / "checkpoint"), stream.PRICE_PART, keep_latest)
    before = sorted(stream.read_price_table(spark, table).collect())
    stream._merge_into_partitions(rows, 0, table, str(tmp_path / "checkpoint"), stream.PRICE_PART, keep_latest)
    assert sorted(stream.read_price_table(spark, table).collect()) == before


def test_statement_stream_handles_a_fetch_split_over_runs(spark, tmp_path):
    universe = universe_tickers(spark.createDataFrame([(1, "A")], "line_no bigint, ticker string"))
    day = dt.datetime(2023, 12, 31)
    old = spark.createDataFrame([("A", "income", "annual", day, "Total Revenue", 1.0, "L1", t(2)), ("A", "income", "annual", day, "Gross Profit", 1.0, "L1", t(2))], CELL_SCHEMA)
    new_part1 = spark.createDataFrame([("A", "income", "annual", day, "TotalRevenue", 5.0, "L2", t(9))], CELL_SCHEMA)
    new_part2 = spark.createDataFrame([("A", "income", "annual", day, "NetIncome", 2.0, "L2", t(9))], CELL_SCHEMA)
    source, table, ckpt = (str(tmp_path / x) for x in ("landing", "table", "checkpoint"))
    for df in (old, new_part1, new_part2):
        df.write.mode("append").parquet(source)
        stream.statement_stream_merge(spark, source, table, ckpt, universe)
    wide = stream.read_statement_table(spark, table, "income").collect()
    assert len(wide) == 1
    assert (wide[0]["total_revenue"], wide[0]["net_income"], wide[0]["gross_profit"]) == (5.0, 2.0, None)
    batch = ingest.statements_merged(old.unionByName(new_part1).unionByName(new_part2), universe, SPECS["income"])
    assert sorted(stream.read_statement_table(spark, table, "income").collect()) == sorted(batch.collect())


def test_a_new_checkpoint_over_an_existing_table_loses_no_file(spark, tmp_path):
    universe = universe_tickers(spark.createDataFrame([(1, "A")], "line_no bigint, ticker string"))
    table = str(tmp_path / "table")
    for run, day in (("one", "2024-01-02"), ("two", "2024-01-03")):
        bars(spark, [("A", day, 1.0, t(4))]).write.parquet(str(tmp_path / run))
        stream.price_stream_merge(spark, str(tmp_path / run), table, str(tmp_path / f"{run}-checkpoint"), universe)
    days = [r["trade_date"].isoformat() for r in stream.read_price_table(spark, table).collect()]
    assert sorted(days) == ["2024-01-02", "2024-01-03"]
    assert not list(tmp_path.glob("*/staged/batch*"))


def test_statements_are_merged_once_per_run_however_many_files_arrive(spark, tmp_path, monkeypatch):
    universe = universe_tickers(spark.createDataFrame([(1, "A")], "line_no bigint, ticker string"))
    source, table, ckpt = (str(tmp_path / x) for x in ("landing", "table", "checkpoint"))
    day = dt.datetime(2023, 12, 31)
    for item, value in (("TotalRevenue", 5.0), ("NetIncome", 2.0), ("GrossProfit", 3.0)):
        cell = [("A", "income", "annual", day, item, value, "L1", t(9))]
        spark.createDataFrame(cell, CELL_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    merges, merge = [], stream._merge_into_partitions
    monkeypatch.setattr(stream, "_merge_into_partitions", lambda *args: (merges.append(args[1]), merge(*args)))
    stream.statement_stream_merge(spark, source, table, ckpt, universe, max_files=1)
    assert len(merges) == 1
    wide = stream.read_statement_table(spark, table, "income").collect()
    assert [(r["total_revenue"], r["net_income"], r["gross_profit"]) for r in wide] == [(5.0, 2.0, 3.0)]


def test_a_run_that_stopped_before_its_merge_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    universe = universe_tickers(spark.createDataFrame([(1, "A")], "line_no bigint, ticker string"))
    source, table, ckpt = (str(tmp_path / x) for x in ("landing", "table", "checkpoint"))

    def stop(*args):
        raise KeyError("stopped")

    bars(spark, [("A", "2024-01-02", 1.0, t(3))]).write.parquet(source)
    with monkeypatch.context() as patched, pytest.raises(KeyError):
        patched.setattr(stream, "_merge_into_partitions", stop)
        stream.price_stream_merge(spark, source, table, ckpt, universe)
    merges, merge = [], stream._merge_into_partitions
    monkeypatch.setattr(stream, "_merge_into_partitions", lambda *args: (merges.append(args[1]), merge(*args)))
    for _ in range(2):
        stream.price_stream_merge(spark, source, table, ckpt, universe)
    assert [r["close"] for r in stream.read_price_table(spark, table).collect()] == [1.0]
    assert len(merges) == 1


def test_the_table_is_merged_once_per_run_however_many_files_arrive(spark, tmp_path, monkeypatch):
    universe = universe_tickers(spark.createDataFrame([(1, "A")], "line_no bigint, ticker string"))
    source, table, ckpt = (str(tmp_path / x) for x in ("new files", "table", "checkpoint"))
    for day in range(2, 7):
        bars(spark, [("A", f"2024-01-0{day}", float(day), t(9))]).coalesce(1).write.mode("append").parquet(source)
    merges, merge = [], stream._merge_into_partitions
    monkeypatch.setattr(stream, "_merge_into_partitions", lambda *args: (merges.append(args[1]), merge(*args)))
    stream.price_stream_merge(spark, source, table, ckpt, universe, max_files=1)
    assert len(merges) == 1
    assert sorted(r["close"] for r in stream.read_price_table(spark, table).collect()) == [2.0, 3.0, 4.0, 5.0, 6.0]
