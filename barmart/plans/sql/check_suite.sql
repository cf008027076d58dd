WITH summary AS (SELECT DISTINCT ticker FROM facts),
counted(check_name, failures) AS (
    SELECT 'fact_date_not_null', count(*) FROM facts WHERE date IS NULL
    UNION ALL SELECT 'fact_ticker_not_null', count(*) FROM facts WHERE ticker IS NULL
    UNION ALL SELECT 'fact_close_not_null', count(*) FROM facts WHERE close IS NULL
    UNION ALL SELECT 'fact_volume_not_null', count(*) FROM facts WHERE volume IS NULL
    UNION ALL SELECT 'fact_ticker_accepted', count(DISTINCT ticker) FROM facts ANTI JOIN listings USING (ticker)
    UNION ALL SELECT 'fact_high_gte_low', count(*) FROM facts WHERE high < low
    UNION ALL SELECT 'fact_return_range', count(*) FROM facts WHERE daily_return NOT BETWEEN -50 AND 50
    UNION ALL SELECT 'summary_ticker_not_null', count(*) FROM summary WHERE ticker IS NULL
    UNION ALL SELECT 'summary_ticker_unique', count(ticker)
              FROM (SELECT ticker FROM summary GROUP BY 1 HAVING count(*) > 1))
SELECT check_name, CASE WHEN check_name LIKE 'fact%' THEN 'fct_stock_prices' ELSE 'agg_stock_prices' END AS table_name,
       failures, failures = 0 AS passed
FROM counted
