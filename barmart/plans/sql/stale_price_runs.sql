WITH marked AS (
    SELECT *, bar_no - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS run,
           max(date) OVER (PARTITION BY ticker) AS last_date
    FROM steps)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS bar_count, close,
       max(date) = last_date AS ongoing
FROM marked
GROUP BY ticker, close, run, last_date
HAVING count(*) >= 5
