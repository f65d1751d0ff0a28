"""Each published table equals its reference SQL (DuckDB) on the landing folders."""

import pytest
from support import data_dir, diff_results, duck

from finlake import jobs
from finlake.plans.reference_sql import names

# Tables whose job is a plain query over the landing (the writing jobs are tested separately).
QUERIES = [n for n in names() if hasattr(jobs, n) and n not in ("backfill_refresh", "write_partitioned_prices", "write_partitioned_history")]


@pytest.fixture(scope="module")
def odd_con():
    return duck(data_dir("odd"))


def test_written_tables_read_back_equal(spark, tmp_path):
    root = data_dir("sf0.001")
    con = duck(root)
    prices = jobs.write_partitioned_prices(spark, root, out=str(tmp_path / "prices"))
    assert diff_results(prices, con, "write_partitioned_prices") == []
    one_month = prices.filter("price_month = DATE'2024-06-01'")
    assert one_month.count() > 0 and one_month.filter("month(measurement_date) != 6").count() == 0
    history = jobs.write_partitioned_history(spark, root, out=str(tmp_path / "history"))
    assert diff_results(history, con, "write_partitioned_history") == []
