SELECT file_path, line_no, date, ticker, open, high, low, close, volume,
       (close - open) / nullif(open, 0) * 100 AS daily_return, high - low AS price_range
FROM typed_lines
