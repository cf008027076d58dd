SELECT ticker, date, count(*) AS row_count, count(DISTINCT bar_id) AS deliveries,
       count(DISTINCT [open, high, low, close, volume]) AS variants, min(close) AS min_close, max(close) AS max_close
FROM facts
WHERE ticker IS NOT NULL
GROUP BY ticker, date
HAVING count(*) > 1
