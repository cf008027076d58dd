SELECT ticker, date_trunc('week', date)::DATE AS week_start, arg_min(open, date) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, date) AS close, sum(volume) AS volume, count(*) AS bar_count
FROM current_bars
GROUP BY ticker, week_start
