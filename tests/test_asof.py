"""The as-of join without a day limit equals looking at every bar."""

import datetime as dt
import random

import pytest

from finlake.operators.asof import asof_join


@pytest.mark.parametrize(("backward", "days", "grain"), [(True, None, "month"), (False, None, "month"), (True, 40, "year"), (False, 3, "month")])
def test_equals_looking_at_every_bar(spark, backward, days, grain):
    pick = random.Random(days)
    day = lambda: dt.date(2020, 1, 1) + dt.timedelta(pick.randrange(1500))
    bars = [(pick.choice("abc"), day(), float(i)) for i in range(120)] + [("a", None, 1.0), (None, day(), 2.0), ("a", dt.date(2021, 5, 5), None)]
    rows = [(i, pick.choice("abcd"), day()) for i in range(200)] + [(200, None, day()), (201, "a", None), (201, "a", None), (202, *bars[0][:2])]
    expected = []
    for i, key, at in rows:
        near = [(b, v) for k, b, v in bars if None not in (key, at, b) and k == key and (b <= at if backward else b >= at)]
        near = [x for x in near if days is None or abs((x[0] - at).days) <= days]
        order = lambda x: (x[0], x[1] is not None, x[1] or 0)
        expected.append((i, key, at, *((max if backward else min)(near, key=order) if near else (None, None))))
    found = asof_join(
        spark.createDataFrame(rows, "id int, key string, at date"),
        spark.createDataFrame(bars, "key string, day date, price double"),
        "key", "at", "day", "price", backward, days, grain,
    )
    assert found.columns == ["id", "key", "at", "day", "price"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
