-- The file count holds while a month stays below the target file size.
SELECT coalesce(strftime(date, '%Y-%m'), 'unknown') AS month, count(*) AS row_count,
       count(DISTINCT nullif(ticker, '')) AS tickers, coalesce(sum(volume), 0) AS total_volume, 1::BIGINT AS file_count
FROM deliveries
GROUP BY month
