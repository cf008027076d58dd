SELECT ticker, date, avg(close) OVER w AS sma_20, sma_20 + 2 * stddev_pop(close) OVER w AS upper_band,
       sma_20 - 2 * stddev_pop(close) OVER w AS lower_band, stddev_samp(simple_return) OVER w * sqrt(252) AS volatility
FROM steps
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING)
QUALIFY bar_no > 20
