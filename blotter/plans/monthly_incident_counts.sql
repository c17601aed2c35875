-- monthly_incident_counts: DuckDB statement of the expected result over the raw tables.
SELECT month, count(*) AS n FROM (SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') THEN CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) END) AS DATE) AS month FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025))
 WHERE month IS NOT NULL GROUP BY month ORDER BY month
