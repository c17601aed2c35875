-- weapon_station_distance: DuckDB statement of the expected result over the raw tables.
SELECT division, count(*) AS n, avg(distance_km) AS average_distance_km FROM (SELECT division, dr_no, d AS distance_km FROM (
   SELECT upper(l.area_name) AS division, l.dr_no, (12742.0 * atan2(sqrt((CASE WHEN (sin(radians(s.lat - l.latd) / 2) * sin(radians(s.lat - l.latd) / 2) + cos(radians(l.latd)) * cos(radians(s.lat)) * (sin(radians(s.lon - l.lond) / 2) * sin(radians(s.lon - l.lond) / 2))) > 1 THEN 1.0 ELSE (sin(radians(s.lat - l.latd) / 2) * sin(radians(s.lat - l.latd) / 2) + cos(radians(l.latd)) * cos(radians(s.lat)) * (sin(radians(s.lon - l.lond) / 2) * sin(radians(s.lon - l.lond) / 2))) END)), sqrt(1 - (CASE WHEN (sin(radians(s.lat - l.latd) / 2) * sin(radians(s.lat - l.latd) / 2) + cos(radians(l.latd)) * cos(radians(s.lat)) * (sin(radians(s.lon - l.lond) / 2) * sin(radians(s.lon - l.lond) / 2))) > 1 THEN 1.0 ELSE (sin(radians(s.lat - l.latd) / 2) * sin(radians(s.lat - l.latd) / 2) + cos(radians(l.latd)) * cos(radians(s.lat)) * (sin(radians(s.lon - l.lond) / 2) * sin(radians(s.lon - l.lond) / 2))) END)))) AS d,
          row_number() OVER (PARTITION BY l.dr_no ORDER BY (12742.0 * atan2(sqrt((CASE WHEN (sin(radians(s.lat - l.latd) / 2) * sin(radians(s.lat - l.latd) / 2) + cos(radians(l.latd)) * cos(radians(s.lat)) * (sin(radians(s.lon - l.lond) / 2) * sin(radians(s.lon - l.lond) / 2))) > 1 THEN 1.0 ELSE (sin(radians(s.lat - l.latd) / 2) * sin(radians(s.lat - l.latd) / 2) + cos(radians(l.latd)) * cos(radians(s.lat)) * (sin(radians(s.lon - l.lond) / 2) * sin(radians(s.lon - l.lond) / 2))) END)), sqrt(1 - (CASE WHEN (sin(radians(s.lat - l.latd) / 2) * sin(radians(s.lat - l.latd) / 2) + cos(radians(l.latd)) * cos(radians(s.lat)) * (sin(radians(s.lon - l.lond) / 2) * sin(radians(s.lon - l.lond) / 2))) > 1 THEN 1.0 ELSE (sin(radians(s.lat - l.latd) / 2) * sin(radians(s.lat - l.latd) / 2) + cos(radians(l.latd)) * cos(radians(s.lat)) * (sin(radians(s.lon - l.lond) / 2) * sin(radians(s.lon - l.lond) / 2))) END)))), s.fid) AS rn
   FROM (SELECT dr_no, area_name, latd, lond FROM (
   SELECT dr_no, area_name, latd, lond, row_number() OVER (PARTITION BY dr_no ORDER BY area_name NULLS FIRST, latd NULLS FIRST, lond NULLS FIRST) AS rn
   FROM (SELECT DISTINCT l.* FROM (SELECT *, unnest(list_distinct(list_filter(string_split(mocodes, ' '), lambda x: x <> ''))) AS tok FROM (SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(lat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latd, CASE WHEN regexp_full_match(regexp_replace(lon, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lon, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lond FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025)) WHERE latd <> 0 AND lond <> 0)) l SEMI JOIN (SELECT code, description FROM (SELECT substr(l, 1, strpos(l, ' ') - 1) AS code, substr(l, strpos(l, ' ') + 1) AS description
   FROM (SELECT regexp_replace(value, '^\s+|\s+$', '', 'g') AS l FROM mo_code_lines) WHERE strpos(l, ' ') > 0) WHERE lower(description) LIKE '%gun%' OR lower(description) LIKE '%weapon%') w ON l.tok = w.code)) WHERE rn = 1) l JOIN (SELECT fid, division, CASE WHEN regexp_full_match(regexp_replace(y, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(y, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(regexp_replace(x, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon FROM police_stations) s ON upper(l.area_name) = upper(s.division) AND s.lat IS NOT NULL AND s.lon IS NOT NULL)
   WHERE rn = 1) GROUP BY division ORDER BY n DESC, division
