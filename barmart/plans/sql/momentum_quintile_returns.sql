WITH closes AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month, arg_max(close, date) AS close
    FROM current_bars WHERE ticker <> '^QZVIDX' GROUP BY ALL),
entries AS (
    SELECT m0.month, m0.ticker, m2.close / m7.close - 1 AS signal, m0.close / m1.close - 1 AS outcome
    FROM closes m0
    JOIN closes m1 ON m1.ticker = m0.ticker AND m1.month = m0.month - INTERVAL 1 MONTH
    JOIN closes m2 ON m2.ticker = m0.ticker AND m2.month = m0.month - INTERVAL 2 MONTH
    JOIN closes m7 ON m7.ticker = m0.ticker AND m7.month = m0.month - INTERVAL 7 MONTH),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY round(signal, 10), ticker) AS i,
           count(*) OVER (PARTITION BY month) AS n
    FROM entries)
SELECT month, (5 * (i - 1) // n + 1)::INT AS quintile, count(*) AS tickers, avg(signal) AS avg_signal,
       avg(outcome) AS avg_return
FROM ranked
GROUP BY ALL
