WITH factors AS (
    SELECT a.ticker, ex_date, CASE WHEN action_type = 'split' THEN amount END AS shares,
           CASE WHEN action_type = 'split' THEN 1 / amount WHEN amount < close THEN 1 - amount / close END AS factor
    FROM actions a ASOF LEFT JOIN current_bars b ON a.ticker = b.ticker AND ex_date > date)
SELECT b.ticker, date, close, coalesce(product(factor), 1) AS price_factor, close * price_factor AS adj_close,
       volume * coalesce(product(shares), 1) AS adj_volume
FROM current_bars b LEFT JOIN factors f ON f.ticker = b.ticker AND ex_date > date
GROUP BY b.ticker, date, close, volume
