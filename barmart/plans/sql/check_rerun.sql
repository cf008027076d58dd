WITH flagged AS (
    SELECT call_no::INT AS call_no, ticker, coalesce(high < low, false) AS inverted,
           coalesce(abs(daily_return) > 50, false) AS extreme,
           coalesce(ticker IN (SELECT ticker FROM listings)
                    OR call_no > 1 AND ticker IN (SELECT ticker FROM watchlists), false) AS accepted
    FROM (SELECT *, unnest([1, 2, 3]) AS call_no FROM facts)),
checked AS (SELECT * FROM flagged WHERE call_no < 3 OR accepted AND NOT inverted AND NOT extreme),
calls AS (
    SELECT call_no, count(accepted) AS fact_rows, fact_rows - count(ticker) AS unnamed,
           count(DISTINCT ticker) + least(unnamed, 1) AS summary_rows,
           [unnamed, count(DISTINCT ticker) FILTER (NOT accepted), count(*) FILTER (inverted),
            count(*) FILTER (extreme), least(unnamed, 1)] AS counts
    FROM (VALUES (1), (2), (3)) numbers(call_no) LEFT JOIN checked USING (call_no)
    GROUP BY call_no)
SELECT call_no,
       unnest(['fact_ticker_not_null', 'fact_ticker_accepted', 'fact_high_gte_low', 'fact_return_range',
               'summary_ticker_not_null']) AS check_name,
       unnest(counts) AS failures, unnest([fact_rows, fact_rows, fact_rows, fact_rows, summary_rows]) AS checked_rows,
       CASE WHEN list_max(counts) > 0 THEN 'failed' ELSE 'finished' END AS stage_state
FROM calls
