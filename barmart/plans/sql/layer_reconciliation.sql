SELECT ticker, count(*) AS landed_rows, count(*) FILTER (date IS NULL) AS no_date,
       count(date) FILTER (close IS NULL) AS no_close,
       count(date) FILTER (close IS NOT NULL AND coalesce(volume, 0) <= 0) AS no_volume,
       count(date) FILTER (close IS NOT NULL AND volume > 0) AS fact_rows,
       count(DISTINCT date) FILTER (close IS NOT NULL AND volume > 0) AS distinct_days,
       fact_rows - distinct_days AS surplus_rows
FROM typed_lines
GROUP BY ticker
