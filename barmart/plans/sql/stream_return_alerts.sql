SELECT DISTINCT bar_id, f.ticker, date, daily_return,
       CASE WHEN daily_return > 50 THEN 'up' ELSE 'down' END AS direction,
       l.ticker IS NOT NULL AS is_listed, company_name, sector
FROM facts f LEFT JOIN listings l ON l.ticker = f.ticker
WHERE daily_return NOT BETWEEN -50 AND 50
