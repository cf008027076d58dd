WITH kept AS (SELECT * FROM current_bars WHERE open > 0 AND ticker <> '^QZVIDX'),
entries AS (
    SELECT *, 'gainers' AS board, -daily_return AS rank_by FROM kept WHERE daily_return > 0
    UNION ALL SELECT *, 'losers', daily_return FROM kept WHERE daily_return < 0
    UNION ALL SELECT *, 'active', -volume FROM kept)
SELECT date, board, (row_number() OVER (PARTITION BY date, board ORDER BY rank_by, ticker))::INT AS place,
       ticker, daily_return, volume
FROM entries
QUALIFY place <= 10
