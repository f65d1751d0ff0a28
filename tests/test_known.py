"""The warehouse as known at month ends equals one built from only what was fetched by then."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from support import data_dir

from finlake import jobs
from finlake.sources.landing import Landing


def _rounded(rows):
    return sorted((tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row) for row in rows), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_a_month_end_equals_a_landing_that_ends_then(spark, tmp_path, scale):
    root = data_dir(scale)
    known = jobs.valuation_as_known(spark, root).cache()
    days = sorted(r[0] for r in known.select("known_on").distinct().collect())
    assert len(days) > 3 and all((day + dt.timedelta(1)).day == 1 for day in days)
    day = days[len(days) // 2]
    end = F.timestamp_micros(F.lit(int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp() + 86_400) * 1_000_000))
    until = str(tmp_path)
    for name in ("price_bars", "statement_cells", "company_payloads"):
        Landing(spark, root).table(name).where(F.col("fetched_at") < end).write.parquet(f"{until}/{name}.parquet")
    Landing(spark, root).ticker_list.write.parquet(f"{until}/ticker_list.parquet")
    expected = jobs.current_valuation(spark, until)
    assert known.columns == ["known_on", *expected.columns]
    assert _rounded(known.where(F.col("known_on") == day).drop("known_on").collect()) == _rounded(expected.collect()) != []
    known.unpersist()
