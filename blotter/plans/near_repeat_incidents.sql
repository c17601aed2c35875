-- near_repeat_incidents: DuckDB statement of the expected result over the raw tables.
WITH located AS (
  SELECT dr_no, crm_cd, CASE WHEN regexp_full_match(date_occ, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') THEN CAST(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS day,
    CASE WHEN regexp_full_match(regexp_replace(lat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(regexp_replace(lon, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lon, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon
  FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025)),
cases AS (
  SELECT dr_no, crm_cd, day, lat, lon FROM located
  WHERE crm_cd IS NOT NULL AND day IS NOT NULL AND lat <> 0 AND lon <> 0
  QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY crm_cd, day, lat, lon) = 1)
SELECT a.dr_no, a.crm_cd, count(*) AS n_earlier, first(b.dr_no ORDER BY b.day DESC, b.dr_no) AS previous_dr_no
FROM cases a JOIN cases b ON a.crm_cd = b.crm_cd AND b.day BETWEEN a.day - 28 AND a.day - 1
WHERE 12742.0 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
  + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 0.4
GROUP BY a.dr_no, a.crm_cd
