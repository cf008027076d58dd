WITH runs AS (
    SELECT run_date, count(DISTINCT file_path) AS files, count(*) AS landed_rows,
           count(*) FILTER (open < 0 OR high < 0 OR low < 0 OR close < 0 OR high < low) = 0 AS passed,
           count(date) FILTER (close IS NOT NULL AND volume > 0) AS valid_rows,
           count(DISTINCT (ticker, date)) FILTER (
               date IS NOT NULL AND close IS NOT NULL AND volume > 0 AND ticker <> '') AS valid_bars
    FROM (SELECT DISTINCT snapshot_date AS run_date FROM raw_bars WHERE isodow(snapshot_date) <= 5)
    JOIN typed_lines ON snapshot_date <= run_date
    GROUP BY run_date)
SELECT run_date, files, landed_rows, passed,
       max(CASE WHEN passed THEN valid_rows ELSE 0 END) OVER (ORDER BY run_date) AS fact_rows,
       max(CASE WHEN passed THEN valid_bars ELSE 0 END) OVER (ORDER BY run_date) AS distinct_bars
FROM runs
