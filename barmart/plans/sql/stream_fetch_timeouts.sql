SELECT q.request_id, ticker,
       CASE WHEN received_at IS NULL THEN 'timeout'
            WHEN error_text IS NOT NULL THEN 'error' ELSE 'answered' END AS status,
       epoch_us(received_at) - epoch_us(requested_at) AS latency_us
FROM fetch_requests q LEFT JOIN provider_replies r
  ON r.request_id = q.request_id AND received_at BETWEEN requested_at AND requested_at + INTERVAL 300 SECOND
