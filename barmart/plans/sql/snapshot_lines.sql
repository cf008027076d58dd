SELECT file_path, line_no, string_split(file_path, '/')[-2][2:]::BIGINT AS watchlist_id,
       coalesce(try_cast(left(string_split(file_path, '_')[-1], 10) AS DATE), modified_at::DATE) AS snapshot_date,
       nullif(date_cell, '') AS date, nullif(texts[1], '') AS open, nullif(texts[2], '') AS high,
       nullif(texts[3], '') AS low, nullif(texts[4], '') AS close, nullif(texts[5], '') AS volume, ticker,
       CASE WHEN NOT readable THEN 'bad_header' WHEN ragged THEN 'ragged_line' END AS reason,
       CASE WHEN reason IS NOT NULL THEN line END AS text
FROM data_lines JOIN snapshot_files USING (file_path)
