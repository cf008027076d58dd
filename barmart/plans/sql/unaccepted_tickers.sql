SELECT ticker, count(*) AS fact_rows, min(date) AS first_date, max(date) AS last_date,
       (SELECT min(l.ticker) FROM listings l
        WHERE translate(trim(l.ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            = translate(trim(f.ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))
                AS suggested_ticker
FROM facts f ANTI JOIN listings USING (ticker)
WHERE ticker IS NOT NULL
GROUP BY ticker
