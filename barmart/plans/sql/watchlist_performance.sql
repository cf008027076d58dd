SELECT watchlist_id, date, count(*) AS members, avg(simple_return) AS portfolio_return,
       100 * product(1 + portfolio_return) OVER (PARTITION BY watchlist_id ORDER BY date) AS index_level
FROM (SELECT DISTINCT watchlist_id, ticker FROM watchlists) JOIN moves USING (ticker)
GROUP BY watchlist_id, date
