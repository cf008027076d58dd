SELECT watchlist_id, run_timestamp, coalesce(successful_tickers, '') AS successful_tickers,
       coalesce(failed_tickers, '') AS failed_tickers, total_fetched, total_failed
FROM run_log
UNION ALL
SELECT * FROM new_runs
