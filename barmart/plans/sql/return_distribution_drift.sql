WITH binned AS (
    SELECT coalesce(sector, 'unknown') AS sector, date_trunc('month', date)::DATE AS month,
           len([edge FOR edge IN [-5, -2, -1, 0, 1, 2, 5] IF edge <= daily_return]) AS bin_no
    FROM current_bars LEFT JOIN listings USING (ticker)
    WHERE daily_return IS NOT NULL),
shares AS (
    SELECT sector, month, slot, count(*) AS observations, (count(*) FILTER (bin_no = slot) + 1) / (count(*) + 8) AS part
    FROM binned, range(8) AS slots(slot)
    GROUP BY sector, month, slot)
SELECT p.sector, p.month, p.observations, sum((p.part - q.part) * ln(p.part / q.part)) AS psi
FROM shares p LEFT JOIN shares q ON q.sector = p.sector AND q.slot = p.slot AND q.month + INTERVAL 1 MONTH = p.month
GROUP BY ALL
