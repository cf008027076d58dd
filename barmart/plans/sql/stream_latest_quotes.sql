SELECT ticker, max(date) AS last_date, arg_max(close, date) AS last_close, arg_max(simple_return, date) AS last_change,
       count(*) AS bar_count, avg(close) AS sma_20, max(close) AS high_20, min(close) AS low_20
FROM (SELECT * FROM steps QUALIFY bar_no > count(*) OVER (PARTITION BY ticker) - 20)
GROUP BY ticker
