SELECT bar_id, ticker, date, open, high, low, close, volume, ingestion_timestamp,
       coalesce(open < 0 OR high < 0 OR low < 0 OR close < 0, false) AS negative_price,
       coalesce(high < low, false) AS high_below_low
FROM deliveries
WHERE negative_price OR high_below_low
