SELECT file_path, count(line_no) AS data_lines, count(*) FILTER (ragged) AS ragged_lines,
       count(*) FILTER (NOT ragged AND (open < 0 OR high < 0 OR low < 0 OR close < 0)) AS negative_prices,
       count(*) FILTER (NOT ragged AND high < low) AS high_below_low,
       CASE WHEN count(line_no) = 0 THEN 'empty'
            WHEN NOT list_has_all(names, ['date', 'open', 'high', 'low', 'close', 'volume', 'ticker']) THEN 'bad_header'
            WHEN ragged_lines > 0 THEN 'malformed'
            WHEN negative_prices > 0 OR high_below_low > 0 THEN 'bad_prices'
            ELSE 'published' END AS verdict
FROM snapshot_texts LEFT JOIN data_lines USING (file_path)
WHERE ends_with(file_path, '.csv')
GROUP BY file_path, names
