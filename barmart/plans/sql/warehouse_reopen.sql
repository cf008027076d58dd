WITH marked AS (
    SELECT *, date IS NOT NULL AND close IS NOT NULL AND volume > 0 AND ingestion_timestamp < '2024-07-01' AS built
    FROM deliveries)
SELECT ticker, count(*) AS staged_rows, max(date) AS staged_last_date, count(*) FILTER (built) AS fact_rows,
       max(date) FILTER (built) AS fact_last_date, nullif(fact_rows, 0) AS total_trading_days
FROM marked
GROUP BY ticker
