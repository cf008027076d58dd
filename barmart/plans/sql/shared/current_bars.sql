SELECT * FROM facts
WHERE ticker IS NOT NULL AND close > 0
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingestion_timestamp DESC, bar_id DESC) = 1
