WITH RECURSIVE links AS (
    SELECT unnest([ticker_a, ticker_b]) AS a, unnest([ticker_b, ticker_a]) AS b
    FROM correlations WHERE round(correlation, 6) >= 0.5),
reach(ticker, industry_id, peer) AS (
    SELECT ticker, industry_id, ticker FROM listings WHERE industry_id IS NOT NULL
    UNION
    SELECT ticker, industry_id, b FROM reach JOIN links ON a = peer)
SELECT ticker, industry_id, min(peer) AS cluster_ticker, count(*) AS cluster_size
FROM reach
GROUP BY ticker, industry_id
