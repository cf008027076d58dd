WITH outcomes AS (SELECT *, request_id IN (SELECT request_id FROM fetched_bars) AS ok FROM fetch_requests)
SELECT watchlist_id, strftime(run_ts, '%Y-%m-%d %H:%M:%S') AS run_timestamp,
       coalesce(string_agg(ticker, ',' ORDER BY list_position, request_id) FILTER (ok), '') AS successful_tickers,
       coalesce(string_agg(ticker, ',' ORDER BY list_position, request_id) FILTER (NOT ok), '') AS failed_tickers,
       count(*) FILTER (ok) AS total_fetched, count(*) FILTER (NOT ok) AS total_failed
FROM outcomes
GROUP BY watchlist_id, run_ts
