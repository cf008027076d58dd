SELECT file_path, line_no, date, nullif(ticker, '') AS ticker, open, high, low, close, volume,
       (close - open) / nullif(open, 0) * 100 AS daily_return, high - low AS price_range,
       CASE WHEN open < 0 OR high < 0 OR low < 0 OR close < 0 THEN 'negative_price'
            WHEN high < low THEN 'high_below_low'
            WHEN coalesce(ticker, '') = '' OR date IS NULL OR close IS NULL OR coalesce(volume, 0) <= 0
                THEN 'incomplete'
            WHEN round(daily_return::VARCHAR::DECIMAL(38, 20), 4) NOT BETWEEN -50 AND 50 THEN 'return_range'
            ELSE 'ok' END AS status
FROM typed_lines
