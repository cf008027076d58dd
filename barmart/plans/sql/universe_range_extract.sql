SELECT bar_id, ticker, date, open, high, low, close, volume
FROM deliveries d
WHERE date < DATE '2024-12-31'
  AND EXISTS (SELECT 1 FROM watchlists w WHERE w.ticker = d.ticker AND w.start_date <= d.date)
