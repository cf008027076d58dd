WITH kept AS (
    SELECT watchlist_id, ticker, snapshot_date, date, close, [open, high, low, close, volume] AS cells
    FROM typed_lines
    WHERE ticker IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY watchlist_id, ticker, snapshot_date, date ORDER BY file_path DESC, line_no DESC) = 1),
pairs AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY watchlist_id, ticker ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT watchlist_id, ticker, snapshot_date FROM kept)
    QUALIFY earlier IS NOT NULL),
newer AS (SELECT * FROM kept SEMI JOIN pairs USING (watchlist_id, ticker, snapshot_date)),
older AS (
    SELECT p.watchlist_id, p.ticker, p.snapshot_date, date, close, cells
    FROM kept k JOIN pairs p ON k.watchlist_id = p.watchlist_id AND k.ticker = p.ticker AND k.snapshot_date = p.earlier)
SELECT watchlist_id, ticker, snapshot_date, date,
       CASE WHEN older.cells IS NULL THEN 'added'
            WHEN newer.cells IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       older.close AS old_close, newer.close AS new_close
FROM older FULL JOIN newer USING (watchlist_id, ticker, snapshot_date, date)
WHERE older.cells IS DISTINCT FROM newer.cells
