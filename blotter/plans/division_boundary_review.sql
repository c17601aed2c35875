-- division_boundary_review: DuckDB statement of the expected result over the raw tables.
WITH sites AS (
  SELECT * FROM (SELECT upper(division) AS name, CASE WHEN regexp_full_match(regexp_replace(y, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(y, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(regexp_replace(x, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon FROM police_stations)
  WHERE lat IS NOT NULL AND lon IS NOT NULL),
located AS (
  SELECT dr_no, area_name, CASE WHEN regexp_full_match(regexp_replace(lat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(regexp_replace(lon, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lon, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025)),
cases AS (
  SELECT dr_no, upper(area_name) AS division, lat, lon FROM located WHERE lat <> 0 AND lon <> 0
  QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY area_name NULLS FIRST, lat, lon) = 1),
distances AS (
  SELECT c.dr_no, c.division, s.name, 12742.0 * asin(sqrt(least(1.0, pow(sin(radians(s.lat - c.lat) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - c.lon) / 2), 2)))) AS km
  FROM cases c, sites s WHERE c.division IN (SELECT name FROM sites)),
ranked AS (
  SELECT division, name, km, min(km) FILTER (name = division) OVER (PARTITION BY dr_no) AS own_km,
    row_number() OVER (PARTITION BY dr_no ORDER BY km, name <> division, name) AS place
  FROM distances)
SELECT division, name AS nearest_division, count(*) AS n, avg(own_km - km) AS mean_extra_km
FROM ranked WHERE place = 1 GROUP BY division, name
