from datetime import date, datetime

from finlake.plans.splits import adjusted_prices


def test_only_splits_after_both_the_day_and_the_fetch_count(spark):
    bars = spark.createDataFrame(
        [
            ("A", date(2020, 1, 2), 60.0, 60.0, 60.0, 60.0, 10, "1", datetime(2020, 1, 3)),
            ("A", date(2020, 1, 3), 30.0, 30.0, None, 30.0, 20, "2", datetime(2021, 6, 1)),
            ("B", date(2020, 1, 2), 5.0, 5.0, 5.0, 5.0, None, "1", datetime(2020, 1, 3)),
        ],
        "ticker string, trade_date date, open double, high double, low double, close double, volume long, load_id string, fetched_at timestamp",
    )
    splits = spark.createDataFrame(
        [
            ("A", datetime(2021, 6, 1), 9.0, datetime(2021, 6, 2)),  # a wrong ratio, corrected next
            ("A", datetime(2021, 6, 1), 2.0, datetime(2021, 6, 3)),
            ("A", datetime(2021, 6, 1), None, datetime(2021, 6, 4)),
            ("A", datetime(2022, 6, 1), 3.0, datetime(2022, 6, 2)),
            ("A", datetime(2022, 6, 1), 3.0, datetime(2022, 6, 2)),
            ("A", datetime(1999, 6, 1), 7.0, datetime(2022, 6, 2)),
        ],
        "ticker string, ex_date timestamp, ratio double, fetched_at timestamp",
    )
    found = {(r.stock_ticker, r.measurement_date.day): r for r in adjusted_prices(bars, splits).collect()}
    assert len(found) == 3
    assert (found["A", 2].split_factor, found["A", 2].close_price, found["A", 2].trading_volume) == (6.0, 10.0, 60.0)
    assert (found["A", 3].split_factor, found["A", 3].close_price, found["A", 3].low_price) == (3.0, 10.0, None)
    assert (found["B", 2].split_factor, found["B", 2].close_price, found["B", 2].trading_volume) == (1.0, 5.0, None)
