WITH wanted AS (
    SELECT watchlist_id, list_position, ticker, session_date AS date
    FROM watchlists LEFT JOIN listings USING (ticker)
    JOIN trading_days ON session_date >= greatest(start_date, listed_on)
                     AND session_date < least(delisted_on, DATE '2025-01-06'))
SELECT watchlist_id, list_position, ticker, min(date) AS start_date, max(date) + 1 AS end_date, count(*) AS sessions
FROM wanted ANTI JOIN facts USING (ticker, date)
GROUP BY watchlist_id, list_position, ticker
