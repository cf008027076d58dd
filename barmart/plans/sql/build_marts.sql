SELECT date, ticker, open, high, low, close, volume, daily_return, price_range, ingestion_timestamp FROM facts
