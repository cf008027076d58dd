-- Every landed file with its lines, the cells of its header, and those cells as names.
SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^' || chr(65279), ''), '\r?\n') AS lines,
       string_split(lines[1], ',') AS header, [lower(trim(cell, ' ')) FOR cell IN header] AS names
FROM snapshot_files
