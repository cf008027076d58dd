WITH numbered AS (
    SELECT file_path, names, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM snapshot_texts WHERE ends_with(file_path, '.csv')),
cut AS (
    SELECT *, string_split(line, ',') AS cells FROM numbered WHERE line_no > 1 AND line <> ''),
bound AS (
    SELECT *, cells[list_position(names, 'date')] AS date_cell,
           [cells[list_position(names, name)]
            FOR name IN ['open', 'high', 'low', 'close', 'volume', 'adj close']] AS texts
    FROM cut),
parsed AS (
    SELECT *, [CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END
               FOR cell IN texts] AS numbers
    FROM bound)
SELECT file_path, line_no, line, cells, date_cell, texts, len(cells) <> len(names) AS ragged,
       list_has_all(names, ['date', 'close']) AS readable,
       try_cast(regexp_extract(trim(date_cell, ' '), '^(\d{4}-\d\d-\d\d)($|[ T]\d)', 1) AS DATE) AS date,
       nullif(cells[list_position(names, 'ticker')], '') AS ticker, numbers[1] AS open, numbers[2] AS high,
       numbers[3] AS low, numbers[4] AS close, numbers[5] AS volume, numbers[6] AS adj_close
FROM parsed
