WITH parsed AS (
    SELECT *, [CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END
               FOR cell IN [open_price, high_price, low_price, close_price, volume]] AS numbers
    FROM raw_bars)
SELECT file_path, line_no, watchlist_id, snapshot_date, ticker,
       try_cast(regexp_extract(trim(trade_date, ' '), '^(\d{4}-\d\d-\d\d)($|[ T]\d)', 1) AS DATE) AS date,
       numbers[1] AS open, numbers[2] AS high, numbers[3] AS low, numbers[4] AS close, numbers[5] AS volume
FROM parsed
