SELECT file_path, line_no, date, ticker, open, high, low, close, volume, adj_close
FROM data_lines
WHERE readable AND NOT ragged
