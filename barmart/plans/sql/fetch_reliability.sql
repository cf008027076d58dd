WITH runs AS (
    SELECT try_strptime(run_timestamp, '%Y-%m-%d %H:%M:%S') AS run_time,
           string_split(coalesce(successful_tickers, ''), ',') AS good,
           string_split(coalesce(failed_tickers, ''), ',') AS bad
    FROM (SELECT DISTINCT * FROM run_log)
    WHERE strftime(run_time, '%Y-%m-%d %H:%M:%S') = run_timestamp),
named AS (SELECT run_time, good, unnest(list_distinct(good || bad)) AS ticker FROM runs),
labelled AS (
    SELECT ticker, run_time, list_contains(good, ticker) AS ok,
           max(CASE WHEN list_contains(good, ticker) THEN run_time END) OVER (PARTITION BY ticker) AS last_success
    FROM named WHERE ticker <> '')
SELECT ticker, count(*) AS runs, count(*) FILTER (NOT ok) AS failures,
       failures / count(*) AS failure_rate, last_success,
       count(*) FILTER (NOT ok AND (last_success IS NULL OR run_time > last_success)) AS failures_since
FROM labelled
GROUP BY ticker, last_success
