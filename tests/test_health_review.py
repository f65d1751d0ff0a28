from datetime import date

from finlake.plans.views import SCORECARD, company_health_review


def test_compares_with_the_last_four_reports(spark):
    metrics = [metric for metric, _, _ in SCORECARD]
    years = [(2023, 1, 30.0), (2022, 2, 20.0), (2021, 3, None), (2020, 4, 10.0), (2019, 5, 900.0)]
    history = spark.createDataFrame(
        [("A", date(year, 12, 31), rank, *[value] * len(metrics)) for year, rank, value in years],
        "stock_ticker string, report_date date, recency_rank long, " + ", ".join(f"{m} double" for m in metrics),
    )
    scorecard = spark.createDataFrame(
        [("A", "S", "pe_ratio", 25.0, 1.0, "worse"), ("A", "S", "roe", 20.0, None, None), ("B", "S", "roe", 1.0, 1.0, "equal")],
        "stock_ticker string, sector string, metric string, value double, benchmark double, direction string",
    )
    found = {(r.stock_ticker, r.metric): r for r in company_health_review(scorecard, history).collect()}
    pe, roe, other = found["A", "pe_ratio"], found["A", "roe"], found["B", "roe"]
    assert (pe.history_mean, pe.history_oldest, pe.history_newest) == (20.0, 10.0, 30.0)
    assert (pe.versus_sector, pe.versus_history, pe.trend) == ("worse", "worse", "worse")
    assert (roe.versus_history, roe.trend) == ("equal", "better")
    assert (other.history_mean, other.versus_history, other.trend) == (None, None, None)
