WITH counted AS (
    SELECT request_id, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
    FROM fetched_bars GROUP BY request_id)
SELECT request_id, ticker,
       CASE WHEN received_at IS NULL OR error_text IS NOT NULL THEN 'error'
            WHEN row_count > 0 THEN 'ok' ELSE 'empty' END AS status,
       coalesce(row_count, 0) AS row_count, first_date, last_date,
       CASE WHEN received_at IS NULL THEN 'no reply' ELSE error_text END AS error_text
FROM fetch_requests LEFT JOIN provider_replies USING (request_id) LEFT JOIN counted USING (request_id)
