WITH known AS (
    SELECT cutoff::DATE AS cutoff, ticker, date, close AS close_known
    FROM generate_series(DATE '2023-02-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS months(cutoff)
    JOIN facts ON ingestion_timestamp < cutoff
    WHERE ticker IS NOT NULL AND close > 0
    QUALIFY row_number() OVER (
        PARTITION BY cutoff, ticker ORDER BY date DESC, ingestion_timestamp DESC, bar_id DESC) = 1)
SELECT cutoff, ticker, date, close_known, close AS close_final, close <> close_known AS restated
FROM known JOIN current_bars USING (ticker, date)
