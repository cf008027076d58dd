SELECT count(*) AS total_rows, count(*) - count(date) AS null_date, count(*) - count(open) AS null_open,
       count(*) - count(high) AS null_high, count(*) - count(low) AS null_low, count(*) - count(close) AS null_close,
       count(*) - count(volume) AS null_volume, count(*) - count(ticker) AS null_ticker,
       count(*) FILTER (open < 0 OR high < 0 OR low < 0 OR close < 0) AS negative_prices,
       count(*) FILTER (high < low) AS high_below_low, negative_prices = 0 AND high_below_low = 0 AS passed
FROM deliveries
