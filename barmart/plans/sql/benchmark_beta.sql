WITH market AS (SELECT date, close FROM current_bars WHERE ticker = '^QZVIDX'),
pairs AS (
    SELECT ticker, simple_return AS y, later.close / earlier.close - 1 AS x
    FROM moves m ASOF JOIN market later ON m.date >= later.date ASOF JOIN market earlier ON m.prev_date >= earlier.date
    WHERE ticker <> '^QZVIDX')
SELECT ticker, count(*) AS observations, regr_slope(y, x) AS beta, regr_intercept(y, x) AS alpha,
       CASE WHEN min(y) < max(y) THEN corr(y, x) ^ 2 END AS r_squared
FROM pairs
GROUP BY ticker
HAVING count(*) >= 60 AND min(x) < max(x)
