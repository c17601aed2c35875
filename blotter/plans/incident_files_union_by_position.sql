-- incident_files_union_by_position: DuckDB statement of the expected result over the raw tables.
SELECT * FROM crimes_2010_2019 UNION ALL SELECT * FROM crimes_2020_2025
