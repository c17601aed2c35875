-- unmatched_area_names: DuckDB statement of the expected result over the raw tables.
SELECT area_name, count(*) AS n FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025) WHERE area_name IS NOT NULL AND upper(area_name) NOT IN (SELECT upper(division) FROM police_stations)
 GROUP BY area_name ORDER BY n DESC, area_name
