-- Each current bar beside the one before it.
SELECT *, row_number() OVER w AS bar_no, lag(date) OVER w AS prev_date, lag(close) OVER w AS prev_close,
       close / lag(close) OVER w - 1 AS simple_return
FROM current_bars
WINDOW w AS (PARTITION BY ticker ORDER BY date)
