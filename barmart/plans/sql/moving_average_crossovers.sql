WITH averaged AS (
    SELECT *, avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS 49 PRECEDING) AS sma_50,
           avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS 199 PRECEDING) AS sma_200,
           sma_50 - sma_200 > sma_200 * 1e-9 AS above
    FROM steps)
SELECT ticker, date, CASE WHEN above THEN 'golden' ELSE 'death' END AS signal, close, sma_50, sma_200
FROM averaged
WHERE bar_no >= 200
QUALIFY above <> lag(above) OVER (PARTITION BY ticker ORDER BY date)
