SELECT s.ticker, s.date, simple_return, ln(s.close / prev_close) AS log_return,
       CASE WHEN s.open > 0 THEN s.open / prev_close - 1 END AS overnight_return, s.close / y.close - 1 AS ytd_return,
       s.close / arg_min(s.close, s.date) OVER (PARTITION BY s.ticker) - 1 AS total_return
FROM steps s ASOF LEFT JOIN current_bars y ON s.ticker = y.ticker AND date_trunc('year', s.date)::DATE > y.date
