SELECT ticker, date, close, max(close) OVER whole AS high_52w, min(close) OVER whole AS low_52w,
       coalesce(close > max(close) OVER rest, false) AS new_high,
       coalesce(close < min(close) OVER rest, false) AS new_low
FROM current_bars
WINDOW whole AS (PARTITION BY ticker ORDER BY date RANGE INTERVAL 364 DAY PRECEDING),
       rest AS (PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
