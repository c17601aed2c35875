-- incident_station_pairs: DuckDB statement of the expected result over the raw tables.
SELECT i.dr_no, i.area_name, s.fid, s.division FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025) i JOIN police_stations s ON upper(i.area_name) = upper(s.division)
