-- incidents_per_area: DuckDB statement of the expected result over the raw tables.
SELECT area_name, count(*) AS n FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025) GROUP BY area_name ORDER BY n DESC, area_name NULLS FIRST
