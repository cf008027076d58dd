WITH centres AS (SELECT ticker, median(simple_return) AS centre FROM moves GROUP BY ticker HAVING count(*) >= 30),
spreads AS (
    SELECT ticker, centre, median(abs(simple_return - centre)) AS spread
    FROM moves JOIN centres USING (ticker) GROUP BY ticker, centre)
SELECT ticker, date, simple_return, 0.6745 * (simple_return - centre) / spread AS robust_score
FROM moves JOIN spreads USING (ticker)
WHERE spread > 0 AND round(abs(robust_score), 6) > 5
