-- Each scorecard ratio beside the company's own last four annual reports.
WITH history AS (
    SELECT stock_ticker, metric, avg(v) AS history_mean, arg_min(v, report_date) AS history_oldest,
           arg_max(v, report_date) AS history_newest, count(*) AS n
    FROM (
        UNPIVOT (
            SELECT stock_ticker, report_date, pe_ratio, ps_ratio, gross_margin, net_profit_margin, free_cash_flow_margin,
                   roe, current_ratio, debt_to_equity, asset_turnover
            FROM historical_metrics WHERE recency_rank <= 4
        ) ON COLUMNS(* EXCLUDE (stock_ticker, report_date)) INTO NAME metric VALUE v
    )
    GROUP BY ALL
), compared AS (
    SELECT c.*, h.*  EXCLUDE (stock_ticker, metric), CASE WHEN c.metric IN ('pe_ratio', 'ps_ratio') THEN -1 ELSE 1 END AS good
    FROM company_scorecard c
    LEFT JOIN history h ON h.stock_ticker = c.stock_ticker AND h.metric = c.metric
)
SELECT stock_ticker, sector, metric, value, benchmark AS sector_benchmark, direction AS versus_sector, history_mean,
       CASE WHEN value IS NULL OR history_mean IS NULL THEN NULL
            WHEN value = history_mean OR abs(value - history_mean) < 1e-9 * greatest(abs(value), abs(history_mean)) THEN 'equal'
            WHEN (value - history_mean) * good > 0 THEN 'better' ELSE 'worse' END AS versus_history,
       history_oldest, history_newest,
       CASE WHEN n IS NULL OR n < 2 THEN NULL
            WHEN history_newest = history_oldest
              OR abs(history_newest - history_oldest) < 1e-9 * greatest(abs(history_newest), abs(history_oldest)) THEN 'equal'
            WHEN (history_newest - history_oldest) * good > 0 THEN 'better' ELSE 'worse' END AS trend
FROM compared
