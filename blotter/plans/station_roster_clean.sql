-- station_roster_clean: DuckDB statement of the expected result over the raw tables.
SELECT upper(division) AS division, count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS n_stations,
 count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS n_unlocated FROM (SELECT fid, division, CASE WHEN regexp_full_match(regexp_replace(y, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(y, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(regexp_replace(x, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon FROM police_stations) GROUP BY upper(division)
