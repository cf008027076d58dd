SELECT date, ticker, open, high, low, close, volume, raw_return AS daily_return, high - low AS price_range,
       ingestion_timestamp
FROM deliveries
