WITH peers AS (SELECT industry_id, ticker, date, capped FROM moves JOIN listings USING (ticker))
SELECT a.industry_id, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS common_days,
       corr(a.capped, b.capped) AS correlation
FROM peers a JOIN peers b ON a.industry_id = b.industry_id AND a.date = b.date AND a.ticker < b.ticker
GROUP BY ALL
HAVING count(*) >= 60 AND min(a.capped) < max(a.capped) AND min(b.capped) < max(b.capped)
