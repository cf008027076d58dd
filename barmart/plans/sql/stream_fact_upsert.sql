SELECT date, ticker, open, high, low, close, volume, daily_return, price_range, ingestion_timestamp
FROM deliveries
WHERE ticker IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingestion_timestamp DESC, bar_id DESC) = 1
    AND close IS NOT NULL AND volume > 0
