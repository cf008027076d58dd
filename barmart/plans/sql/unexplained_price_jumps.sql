SELECT m.ticker, date, prev_close, close, coalesce(product(amount), 1) AS split_factor,
       close * split_factor / prev_close - 1 AS adjusted_return
FROM moves m LEFT JOIN actions a
  ON a.ticker = m.ticker AND action_type = 'split' AND ex_date > prev_date AND ex_date <= date
GROUP BY m.ticker, date, prev_close, close
HAVING round(abs(adjusted_return), 6) > 0.3
