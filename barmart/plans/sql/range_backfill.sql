WITH patch AS (
    SELECT ticker, date, volume FROM typed_lines
    WHERE ticker IS NOT NULL AND date IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY ticker ORDER BY snapshot_date DESC, file_path DESC) = 1),
ranges AS (
    SELECT ticker, min(date) AS from_date, max(date) AS to_date, count(*) AS rows_inserted,
           coalesce(sum(volume), 0) AS volume_inserted
    FROM patch GROUP BY ticker)
SELECT ticker, from_date, to_date, count(*) FILTER (date BETWEEN from_date AND to_date) AS rows_deleted, rows_inserted,
       count(bar_id) - rows_deleted + rows_inserted AS rows_after,
       volume_inserted + coalesce(sum(volume) FILTER (date IS NULL OR date < from_date OR date > to_date), 0)
           AS volume_after
FROM ranges LEFT JOIN deliveries USING (ticker)
GROUP BY ticker, from_date, to_date, rows_inserted, volume_inserted
