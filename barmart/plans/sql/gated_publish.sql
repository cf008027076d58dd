WITH offered AS (
    SELECT 1 AS turn, date, ticker, open, high, low, close, volume FROM typed_lines
    UNION ALL
    SELECT 2, date, ticker, open, high, low, close, volume FROM deliveries),
profiles AS (
    SELECT * FROM (VALUES (1, 'raw_bars'), (2, 'daily_bars')) AS turns(turn, delivery), LATERAL (
        SELECT count(*) AS total_rows, count(*) - count(date) AS null_date, count(*) - count(open) AS null_open,
               count(*) - count(high) AS null_high, count(*) - count(low) AS null_low,
               count(*) - count(close) AS null_close,
               count(*) - count(volume) AS null_volume, count(*) - count(ticker) AS null_ticker,
               count(*) FILTER (open < 0 OR high < 0 OR low < 0 OR close < 0) AS negative_prices,
               count(*) FILTER (high < low) AS high_below_low, negative_prices = 0 AND high_below_low = 0 AS passed
        FROM offered WHERE offered.turn = turns.turn))
SELECT * EXCLUDE (turn),
       coalesce(last_value(CASE WHEN passed THEN total_rows END IGNORE NULLS) OVER (ORDER BY turn), 0) AS stored_rows
FROM profiles
