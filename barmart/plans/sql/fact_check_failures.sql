SELECT check_name, date, ticker, open, high, low, close, volume, daily_return, price_range, ingestion_timestamp
FROM (SELECT 'ticker_not_null' AS check_name, * FROM facts WHERE ticker IS NULL
      UNION ALL SELECT 'high_gte_low', * FROM facts WHERE high < low
      UNION ALL SELECT 'return_range', * FROM facts WHERE daily_return NOT BETWEEN -50 AND 50)
