WITH events AS (
    SELECT a.ticker, min(bar_no) AS bar_0
    FROM actions a JOIN steps s ON s.ticker = a.ticker AND date BETWEEN ex_date AND ex_date + 7
    WHERE action_type = 'dividend'
    GROUP BY a.ticker, ex_date),
excesses AS (
    SELECT m.ticker, m.bar_no, m.simple_return - market.simple_return AS excess
    FROM moves m JOIN moves market ON market.date = m.date AND market.ticker = '^QZVIDX')
SELECT (bar_no - bar_0)::INT AS bar_offset, count(*) AS observations, avg(excess) AS mean_excess,
       median(excess) AS median_excess
FROM events JOIN excesses USING (ticker)
WHERE bar_offset BETWEEN -5 AND 5
GROUP BY bar_offset
