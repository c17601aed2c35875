-- distinct_incidents: DuckDB statement of the expected result over the raw tables.
SELECT DISTINCT * FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025)
