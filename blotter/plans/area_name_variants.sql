-- area_name_variants: DuckDB statement of the expected result over the raw tables.
SELECT area_key, area_name, n, count(*) OVER (PARTITION BY area_key) AS n_variants FROM (
 SELECT upper(regexp_replace(area_name, '^\s+|\s+$', '', 'g')) AS area_key, area_name, count(*) AS n FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025) WHERE area_name IS NOT NULL GROUP BY area_name)
 ORDER BY area_key, n DESC, area_name
