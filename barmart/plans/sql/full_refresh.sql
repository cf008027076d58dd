-- An empty ticker becomes null on its way through the processed store.
WITH kept AS (
    SELECT * REPLACE (nullif(ticker, '') AS ticker),
           round(((close - open) / nullif(open, 0) * 100)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS daily_return
    FROM landed_bars
    WHERE close IS NOT NULL AND volume > 0
      AND NOT EXISTS (SELECT 1 FROM landed_bars WHERE open < 0 OR high < 0 OR low < 0 OR close < 0 OR high < low))
SELECT ticker, count(*) AS total_trading_days,
       round(sum((daily_return * 10000)::HUGEINT) / count(daily_return)) / 10000 AS avg_daily_return,
       max(daily_return) AS max_daily_return, min(daily_return) AS min_daily_return, round(avg(volume)) AS avg_volume,
       round(max(close)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS all_time_high,
       round(min(close)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS all_time_low
FROM kept
GROUP BY ticker
