-- monthly_closure_rate: DuckDB statement of the expected result over the raw tables.
SELECT month, count(*) AS total, CAST(round(CAST(CAST(CAST(sum(c) AS DOUBLE) / count(*) * 100 AS VARCHAR) AS DECIMAL(38,12)), 6) AS DOUBLE) AS closed_case_rate FROM (
 SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') THEN CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) END) AS DATE) AS month, CASE WHEN status_desc IN ('UNK', 'Invest Cont') THEN 0 ELSE 1 END AS c FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025)
 WHERE date_rptd IS NOT NULL AND date_rptd <> '' AND area_name IS NOT NULL AND area_name <> '' AND status_desc IS NOT NULL AND status_desc <> '')
 WHERE month IS NOT NULL GROUP BY month ORDER BY month
