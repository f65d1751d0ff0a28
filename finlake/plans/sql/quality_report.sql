-- Failure counts of the eleven bound checks.
SELECT * FROM (VALUES
    ('annual_financials', 'measurement_date', 'date_gap',
     (SELECT count(*) FROM check_max_date_gap)),
    ('annual_financials', 'historical_market_cap', 'product',
     (SELECT count(*) FROM check_calculation_integrity WHERE table_name = 'annual_financials')),
    ('annual_financials', 'shares_outstanding', 'non_negative',
     (SELECT count(*) FROM check_non_negative WHERE table_name = 'annual_financials' AND column_name = 'shares_outstanding')),
    ('ttm_snapshot', 'current_market_cap', 'not_null',
     (SELECT count(*) FROM check_not_null WHERE column_name = 'current_market_cap')),
    ('ttm_snapshot', 'current_market_cap', 'product',
     (SELECT count(*) FROM check_calculation_integrity WHERE table_name = 'ttm_snapshot')),
    ('ttm_snapshot', 'ttm_total_revenue', 'non_negative',
     (SELECT count(*) FROM check_non_negative WHERE table_name = 'ttm_snapshot' AND column_name = 'ttm_total_revenue')),
    ('ttm_snapshot', 'shares_outstanding', 'non_negative',
     (SELECT count(*) FROM check_non_negative WHERE table_name = 'ttm_snapshot' AND column_name = 'shares_outstanding')),
    ('ttm_snapshot', 'shares_outstanding', 'not_null',
     (SELECT count(*) FROM check_not_null WHERE column_name = 'shares_outstanding')),
    ('ttm_snapshot', 'current_price', 'non_negative',
     (SELECT count(*) FROM check_non_negative WHERE table_name = 'ttm_snapshot' AND column_name = 'current_price')),
    ('ttm_snapshot', 'latest_price_date', 'not_null',
     (SELECT count(*) FROM check_not_null WHERE column_name = 'latest_price_date')),
    ('ttm_snapshot', 'latest_price_date', 'recent',
     (SELECT count(*) FROM check_is_recent))
) AS t(table_name, column_name, check_name, failures)
