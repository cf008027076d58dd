WITH named AS (
    SELECT *, regexp_extract(
               string_split(file_path, '/')[-1], '(?s)^(.+)_(\d{4}-\d\d-\d\d)\.csv$', ['symbol', 'day']) AS parts,
           len([line FOR line IN lines[2:] IF line <> '']) AS line_count,
           ['date', 'open', 'high', 'low', 'close', 'volume', 'ticker'] AS expected
    FROM snapshot_texts)
SELECT file_path, CASE WHEN try_cast(parts.day AS DATE) IS NOT NULL THEN parts.symbol END AS ticker,
       try_cast(parts.day AS DATE) AS snapshot_date, strlen(csv_text) AS size_bytes, line_count AS data_lines,
       CASE WHEN NOT ends_with(file_path, '.csv') THEN 'ignored'
            WHEN line_count = 0 THEN 'empty'
            WHEN NOT list_has_all(names, expected) THEN 'missing_columns'
            WHEN len(names) > 7 THEN 'extra_columns'
            WHEN names <> expected THEN 'reordered'
            ELSE 'standard' END AS layout
FROM named
