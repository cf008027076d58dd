SELECT ticker, date, open, high, low, close, volume, snapshot_date, count(*) OVER (PARTITION BY ticker, date) AS copies
FROM typed_lines
WHERE ticker IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY snapshot_date DESC, file_path DESC, line_no DESC) = 1
