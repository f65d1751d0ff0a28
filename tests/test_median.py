"""Exact medians against Python's own, on skewed rows built here."""

import random
import statistics

from finlake.operators.median import exact_medians


def test_exact_medians_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(6000):
        group = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"g{i % 9}")
        a = None if i % 13 == 0 else float(rng.choice([0.0, 0.0, 1.0, 2.5, -3.0, rng.random()]))
        b = None if group == "g4" else rng.gauss(0.0, 1.0)
        rows.append((group, a, b))
    rows.append(("lonely", 5.0, None))
    df = spark.createDataFrame(rows, "g string, a double, b double").repartition(7)
    got = {r["g"]: (r["ma"], r["mb"]) for r in exact_medians(df, "g", [("ma", "a"), ("mb", "b")]).collect()}

    def brute(group, idx):
        values = [r[idx] for r in rows if r[0] == group and r[idx] is not None]
        return statistics.median(values) if values else None

    groups = {r[0] for r in rows}
    assert set(got) == groups
    for g in groups:
        for idx, value in zip((1, 2), got[g]):
            expected = brute(g, idx)
            assert (value is None and expected is None) or abs(value - expected) < 1e-12


def test_a_hot_group_is_counted_not_gathered(spark):
    """No aggregate that holds all of a group's values in one task."""
    df = spark.range(2000).selectExpr("'hot' as g", "cast(id % 997 as double) as a")
    medians = exact_medians(df, "g", [("m", "a")])
    assert medians.collect()[0]["m"] == statistics.median(float(i % 997) for i in range(2000))
    plan = medians._jdf.queryExecution().optimizedPlan().toString()
    assert "percentile" not in plan and "median" not in plan


def test_positions_number_rows_across_pages(spark):
    from finlake.plans.universe import listed_positions

    rows = [(page, row, f"S{(page * 7 + row) % 40}") for page in (3, 1, 2) for row in range(1, 21)]
    listed = spark.createDataFrame(rows, "page_id long, row_position long, symbol string").repartition(5)
    found = {r.ticker: r.position for r in listed_positions(listed).collect()}
    order = list(dict.fromkeys(symbol for _, _, symbol in sorted(rows)))
    assert found == {symbol: i + 1 for i, symbol in enumerate(order)}
