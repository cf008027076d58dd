WITH RECURSIVE links AS (
    SELECT old_ticker, new_ticker FROM ticker_changes
    WHERE new_ticker <> old_ticker
    QUALIFY row_number() OVER (PARTITION BY old_ticker ORDER BY effective_date DESC, change_id DESC) = 1),
walks(old_ticker, reached, passed) AS (
    SELECT old_ticker, new_ticker, [old_ticker] FROM links
    UNION ALL
    SELECT w.old_ticker, new_ticker, list_append(passed, reached)
    FROM walks w JOIN links l ON l.old_ticker = reached
    WHERE NOT list_contains(passed, reached)),
ends AS (SELECT * FROM walks WHERE reached NOT IN (SELECT old_ticker FROM links))
SELECT old_ticker, reached AS current_ticker, len(passed)::INT AS hops, reached IS NULL AS cyclic,
       (SELECT count(DISTINCT date) FROM facts WHERE ticker = links.old_ticker) AS history_days
FROM links LEFT JOIN ends USING (old_ticker)
