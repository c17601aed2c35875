-- incident_station_distances: DuckDB statement of the expected result over the raw tables.
SELECT l.dr_no, s.fid, (12742.0 * atan2(sqrt((CASE WHEN (sin(radians(s.lat - l.latd) / 2) * sin(radians(s.lat - l.latd) / 2) + cos(radians(l.latd)) * cos(radians(s.lat)) * (sin(radians(s.lon - l.lond) / 2) * sin(radians(s.lon - l.lond) / 2))) > 1 THEN 1.0 ELSE (sin(radians(s.lat - l.latd) / 2) * sin(radians(s.lat - l.latd) / 2) + cos(radians(l.latd)) * cos(radians(s.lat)) * (sin(radians(s.lon - l.lond) / 2) * sin(radians(s.lon - l.lond) / 2))) END)), sqrt(1 - (CASE WHEN (sin(radians(s.lat - l.latd) / 2) * sin(radians(s.lat - l.latd) / 2) + cos(radians(l.latd)) * cos(radians(s.lat)) * (sin(radians(s.lon - l.lond) / 2) * sin(radians(s.lon - l.lond) / 2))) > 1 THEN 1.0 ELSE (sin(radians(s.lat - l.latd) / 2) * sin(radians(s.lat - l.latd) / 2) + cos(radians(l.latd)) * cos(radians(s.lat)) * (sin(radians(s.lon - l.lond) / 2) * sin(radians(s.lon - l.lond) / 2))) END)))) AS distance_km FROM (SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(lat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latd, CASE WHEN regexp_full_match(regexp_replace(lon, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lon, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lond FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025)) WHERE latd <> 0 AND lond <> 0) l
 JOIN (SELECT fid, division, CASE WHEN regexp_full_match(regexp_replace(y, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(y, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(regexp_replace(x, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon FROM police_stations) s ON upper(l.area_name) = upper(s.division) AND s.lat IS NOT NULL AND s.lon IS NOT NULL
