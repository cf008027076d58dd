WITH unnested AS (
    SELECT request_id, ticker, start_date, end_date, [label.field_name FOR label IN column_labels] AS fields,
           unnest(bars) AS bar, generate_subscripts(bars, 1) AS position
    FROM fetch_requests JOIN provider_replies USING (request_id)
    WHERE error_text IS NULL),
bound AS (
    SELECT request_id, position, ticker, bar.trade_date AS date,
           [bar.cells[list_position(fields, name)] FOR name IN ['Open', 'High', 'Low', 'Close', 'Volume']] AS cells,
           [CASE WHEN isfinite(cell) THEN cell END FOR cell IN cells] AS numbers
    FROM unnested
    WHERE bar.trade_date >= start_date AND bar.trade_date < end_date)
SELECT request_id, position, ticker, date,
       numbers[1] AS open, numbers[2] AS high, numbers[3] AS low, numbers[4] AS close, numbers[5] AS volume
FROM bound
