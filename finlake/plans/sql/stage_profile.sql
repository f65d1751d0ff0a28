-- Profile dimension with warehouse names.
SELECT ticker AS stock_ticker, short_name AS company_name, sector, industry, full_time_employees AS employee_count,
       long_business_summary AS business_summary, city, country, market_cap, load_id
FROM profile_dimension
