WITH expected AS (
    SELECT ticker, session_date AS date, row_number() OVER (PARTITION BY ticker ORDER BY session_date) AS session_no
    FROM listings JOIN trading_days
      ON session_date >= greatest(listed_on, DATE '2023-01-01')
     AND session_date < least(delisted_on, DATE '2025-01-01')),
missing AS (
    SELECT *, session_no - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run
    FROM expected ANTI JOIN facts USING (ticker, date))
SELECT ticker, min(date) AS start_date, max(date) + 1 AS end_date, count(*) AS sessions
FROM missing
GROUP BY ticker, run
