WITH falls AS (
    SELECT ticker, date, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak, 1 - close / peak AS drawdown
    FROM current_bars),
troughs AS (
    SELECT ticker, peak, drawdown, CASE WHEN drawdown > 0 THEN date END AS trough_date FROM falls
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY round(drawdown, 10) DESC, date) = 1)
SELECT ticker, drawdown AS max_drawdown,
       max(date) FILTER (date < trough_date AND close = peak) AS peak_date, trough_date,
       min(date) FILTER (date > trough_date AND close >= peak) AS recovery_date
FROM troughs JOIN current_bars USING (ticker)
GROUP BY ticker, drawdown, trough_date
