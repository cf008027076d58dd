WITH loads AS (
    SELECT *, [open, high, low, close, volume] AS cells FROM deliveries
    WHERE ticker IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date, ingestion_timestamp ORDER BY bar_id DESC) = 1),
changes AS (
    SELECT * FROM loads
    QUALIFY cells IS DISTINCT FROM lag(cells) OVER (PARTITION BY ticker, date ORDER BY ingestion_timestamp))
SELECT ticker, date, (row_number() OVER w)::INT AS version_no, open, high, low, close, volume,
       ingestion_timestamp AS valid_from, lead(ingestion_timestamp) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY ticker, date ORDER BY ingestion_timestamp)
