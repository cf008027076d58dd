WITH snapshots AS (
    SELECT request_id, watchlist_id, run_ts::DATE AS snapshot_date
    FROM fetch_requests SEMI JOIN fetched_bars USING (request_id)
    QUALIFY row_number() OVER (
        PARTITION BY watchlist_id, ticker, run_ts::DATE ORDER BY run_ts DESC, request_id DESC) = 1)
SELECT * EXCLUDE (request_id) FROM snapshots JOIN fetched_bars USING (request_id)
