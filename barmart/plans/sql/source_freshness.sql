WITH first_loads AS (
    SELECT ticker, date, min(ingestion_timestamp)::DATE AS load_day,
           date + CASE isodow(date) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS due_day
    FROM facts WHERE date <= DATE '2024-12-31' GROUP BY ticker, date),
active AS (
    SELECT ticker, max(date) AS last_date, count(*) FILTER (load_day > due_day) AS late_days,
           max(load_day - date)::INT AS max_delay_days
    FROM listings LEFT JOIN first_loads USING (ticker)
    WHERE delisted_on IS NULL OR delisted_on > DATE '2024-12-31'
    GROUP BY ticker),
lagging AS (
    SELECT *, (SELECT count(*) FROM trading_days
               WHERE session_date > last_date AND session_date <= DATE '2024-12-31') AS behind
    FROM active)
SELECT ticker, last_date, CASE WHEN last_date IS NOT NULL THEN behind END AS sessions_behind, late_days, max_delay_days,
       CASE WHEN last_date IS NULL THEN 'missing' WHEN behind = 0 THEN 'fresh' ELSE 'stale' END AS status
FROM lagging
