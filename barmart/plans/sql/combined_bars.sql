SELECT bar_id, ticker, date, open, high, low, close, volume, ingestion_timestamp FROM deliveries
UNION ALL BY NAME
SELECT * FROM typed_lines
