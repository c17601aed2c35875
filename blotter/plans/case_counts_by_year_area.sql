-- case_counts_by_year_area: DuckDB statement of the expected result over the raw tables.
SELECT year, area_name, count(*) AS total, CAST(sum(is_closed) AS BIGINT) AS closed FROM (SELECT CAST(year(CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') THEN CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) END) AS INTEGER) AS year, area_name, CASE WHEN status_desc IN ('UNK', 'Invest Cont') THEN 0 ELSE 1 END AS is_closed FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025)
   WHERE date_rptd IS NOT NULL AND date_rptd <> '' AND area_name IS NOT NULL AND area_name <> ''
     AND status_desc IS NOT NULL AND status_desc <> '') WHERE year IS NOT NULL GROUP BY year, area_name
