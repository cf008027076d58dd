SELECT ticker, grain, date_trunc(grain, date)::DATE AS period_start, arg_min(b.open, date) AS open, max(high) AS high,
       min(low) AS low, arg_max(b.close, date) AS close, sum(volume) AS volume, count(*) AS bar_count,
       (arg_max(b.close, date) - arg_min(b.open, date)) / nullif(arg_min(b.open, date), 0) * 100 AS period_return
FROM current_bars b, (VALUES ('week'), ('month'), ('quarter'), ('year')) AS grains(grain)
GROUP BY ticker, grain, period_start
