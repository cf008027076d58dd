SELECT date, count(*) FILTER (close > prev_close) AS advancers, count(*) FILTER (close < prev_close) AS decliners,
       count(*) FILTER (close = prev_close) AS unchanged,
       coalesce(sum(volume) FILTER (close > prev_close), 0) AS up_volume,
       coalesce(sum(volume) FILTER (close < prev_close), 0) AS down_volume,
       (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS ad_line
FROM moves
WHERE ticker <> '^QZVIDX'
GROUP BY date
