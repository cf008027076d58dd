WITH source AS (
    SELECT ticker, date, [open, high, low, close, volume] AS incoming
    FROM typed_lines
    WHERE ticker IS NOT NULL AND date IS NOT NULL AND close > 0 AND volume > 0
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date ORDER BY snapshot_date DESC, file_path DESC, line_no DESC) = 1),
target AS (SELECT ticker, date, [open, high, low, close, volume] AS existing FROM current_bars),
merged AS (SELECT *, coalesce(incoming, existing) AS cells FROM target FULL JOIN source USING (ticker, date))
SELECT ticker, date, cells[1] AS open, cells[2] AS high, cells[3] AS low, cells[4] AS close, cells[5] AS volume,
       CASE WHEN existing IS NULL THEN 'inserted'
            WHEN existing IS DISTINCT FROM cells THEN 'updated' ELSE 'unchanged' END AS outcome
FROM merged
