-- geocoded_incidents: DuckDB statement of the expected result over the raw tables.
SELECT dr_no, area_name, latd AS lat, lond AS lon FROM (SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(lat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latd, CASE WHEN regexp_full_match(regexp_replace(lon, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lon, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lond FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025)) WHERE latd <> 0 AND lond <> 0)
