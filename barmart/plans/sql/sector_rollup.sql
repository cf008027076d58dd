WITH placed AS (
    SELECT date_trunc('month', date)::DATE AS month, level, ticker, open, raw_return, close * volume AS traded,
           CASE WHEN contains(level, 'venue') THEN coalesce(venue, 'unknown') ELSE 'all' END AS venue,
           CASE WHEN contains(level, 'sector') THEN coalesce(sector, 'unknown') ELSE 'all' END AS sector
    FROM current_bars LEFT JOIN listings USING (ticker),
         (VALUES ('venue_sector'), ('venue'), ('sector'), ('market')) AS levels(level)
    WHERE ticker <> '^QZVIDX')
SELECT month, level, venue, sector, count(DISTINCT ticker) AS tickers, count(*) AS bar_count,
       sum(traded) AS traded_value,
       avg(raw_return) FILTER (open > 0) AS avg_return,
       sum(raw_return * traded) FILTER (open > 0) / sum(traded) FILTER (open > 0) AS weighted_return
FROM placed
GROUP BY month, level, venue, sector
