WITH labelled AS (
    SELECT file_path, ticker IS NOT NULL AND date IS NOT NULL AND row_number() OVER (
        PARTITION BY watchlist_id, ticker, date ORDER BY snapshot_date DESC, file_path DESC, line_no DESC) = 1 AS wins
    FROM typed_lines)
SELECT file_path, count(*) AS line_count, count(*) FILTER (wins) AS winning_lines,
       CASE WHEN winning_lines > 0 THEN 'keep' ELSE 'retire' END AS verdict
FROM labelled
GROUP BY file_path
