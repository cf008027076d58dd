WITH panel AS (
    SELECT ticker, session_date
    FROM (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM current_bars GROUP BY ticker)
    JOIN trading_days ON session_date BETWEEN first_date AND last_date)
SELECT p.ticker, session_date AS date, b.date AS source_date, close,
       CASE WHEN b.date < session_date THEN 0 ELSE volume END AS volume, b.date < session_date AS is_filled
FROM panel p ASOF JOIN current_bars b ON p.ticker = b.ticker AND session_date >= b.date
