-- reporting_delay_by_area: DuckDB statement of the expected result over the raw tables.
SELECT area_name, count(*) AS n, avg(delay) AS mean_delay_days, CAST(max(delay) AS INTEGER) AS max_delay_days FROM (
 SELECT area_name, datediff('day', CASE WHEN regexp_full_match(date_occ, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') THEN CAST(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS DATE) END, CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') THEN CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) END) AS delay FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025))
 WHERE area_name IS NOT NULL AND delay IS NOT NULL GROUP BY area_name ORDER BY area_name
