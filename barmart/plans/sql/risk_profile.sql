WITH ranked AS (
    SELECT ticker, year(date)::INT AS year, simple_return AS r,
           row_number() OVER (PARTITION BY ticker, year(date) ORDER BY simple_return) AS place,
           ceil(count(*) OVER (PARTITION BY ticker, year(date)) / 20) AS k
    FROM moves)
SELECT ticker, year, count(*) AS observations, avg(r) * 252 AS annual_return, stddev_samp(r) * sqrt(252) AS volatility,
       CASE WHEN min(r) < max(r) THEN annual_return / volatility END AS sharpe,
       -max(r) FILTER (place = k) AS var_95, -avg(r) FILTER (place <= k) AS shortfall_95
FROM ranked
GROUP BY ticker, year
HAVING count(*) >= 20
