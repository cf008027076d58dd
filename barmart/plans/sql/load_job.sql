SELECT ticker, count(*) AS total_trading_days,
       round(sum((daily_return * 10000)::HUGEINT) / count(daily_return)) / 10000 AS avg_daily_return,
       max(daily_return) AS max_daily_return, min(daily_return) AS min_daily_return, round(avg(volume)) AS avg_volume,
       round(max(close)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS all_time_high,
       round(min(close)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS all_time_low
FROM (SELECT * REPLACE (nullif(ticker, '') AS ticker) FROM facts)
GROUP BY ticker
