-- Every delivered bar. Going through text makes rounding apply to a double's shortest decimal form.
SELECT bar_id, ticker, trade_date AS date,
       open_price AS open, high_price AS high, low_price AS low, close_price AS close, volume,
       (close - open) / nullif(open, 0) * 100 AS raw_return,
       round(raw_return::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS daily_return,
       round((high - low)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS price_range,
       ingestion_timestamp
FROM daily_bars
