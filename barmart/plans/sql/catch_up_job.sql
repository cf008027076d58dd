-- A bar comes from the first day that offers a sound one, and is that day's last offer.
WITH added AS (
    SELECT offer.ticker, date, open, high, low, close, volume, run_ts::DATE AS fetched_on
    FROM numbered_bars offer JOIN fetch_requests USING (request_id)
    WHERE date IN (SELECT session_date FROM trading_days) AND offer.ticker IS NOT NULL AND close > 0 AND volume > 0
      AND NOT coalesce(least(open, high, low) < 0 OR high < low, false)
    QUALIFY row_number() OVER (
        PARTITION BY offer.ticker, date ORDER BY fetched_on, run_ts DESC, request_id DESC, position DESC) = 1)
SELECT ticker, date, open, high, low, close, volume, NULL::DATE AS fetched_on FROM current_bars
UNION ALL SELECT * FROM added ANTI JOIN current_bars USING (ticker, date)
