WITH headers AS (
    SELECT file_path, generate_subscripts(header, 1)::INT AS column_no, trim(unnest(header), ' ') AS column_name
    FROM snapshot_texts WHERE ends_with(file_path, '.csv') AND lines[1] <> ''),
cut AS (
    SELECT file_path, generate_subscripts(cells, 1) AS column_no, trim(unnest(cells), ' ') AS cell
    FROM data_lines WHERE NOT ragged),
filled AS (
    SELECT *, coalesce(try_cast(left(cell, 10) AS DATE) >= DATE '0001-01-01', false) AS is_day
    FROM cut WHERE cell <> '')
SELECT file_path, headers.column_no, column_name,
       CASE WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')) THEN 'double'
            WHEN bool_and(is_day AND regexp_full_match(cell, '\d{4}-\d\d-\d\d')) THEN 'date'
            WHEN bool_and(is_day AND regexp_full_match(cell, '(?s)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d.*)?'))
                THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(cell) AS filled_cells
FROM headers LEFT JOIN filled USING (file_path, column_no)
GROUP BY ALL
