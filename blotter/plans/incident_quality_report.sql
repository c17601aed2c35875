-- incident_quality_report: DuckDB statement of the expected result over the raw tables.
WITH b AS (SELECT source, count(*) AS n_rows, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') THEN CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) END) IS NULL) AS bad_date, count(*) FILTER (WHERE (area_name IS NULL OR area_name = '')) AS no_area, count(*) FILTER (WHERE (status_desc IS NULL OR status_desc = '')) AS no_status, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(vict_age, '^\s+|\s+$', '', 'g'), '-?[0-9]+') THEN TRY_CAST(regexp_replace(vict_age, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL) AS bad_age, count(*) FILTER (WHERE ((CASE WHEN regexp_full_match(regexp_replace(lat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(lon, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lon, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(lat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = 0 OR (CASE WHEN regexp_full_match(regexp_replace(lon, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lon, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = 0)) AS no_location, count(*) FILTER (WHERE area_name IS NOT NULL AND upper(area_name) NOT IN (SELECT upper(division) FROM police_stations)) AS unknown_area FROM (SELECT *, 'crimes_2010_2019' AS source FROM crimes_2010_2019 UNION ALL BY NAME SELECT *, 'crimes_2020_2025' AS source FROM crimes_2020_2025) GROUP BY source),
 u AS (SELECT source, count(*) AS n FROM (SELECT DISTINCT source, rid FROM (SELECT source, rid, unnest(t) AS tok FROM
 (SELECT source, row_number() OVER () AS rid, list_filter(string_split(mocodes, ' '), lambda x: x <> '') AS t FROM (SELECT *, 'crimes_2010_2019' AS source FROM crimes_2010_2019 UNION ALL BY NAME SELECT *, 'crimes_2020_2025' AS source FROM crimes_2020_2025))) WHERE tok NOT IN (SELECT code FROM (SELECT substr(l, 1, strpos(l, ' ') - 1) AS code, substr(l, strpos(l, ' ') + 1) AS description
   FROM (SELECT regexp_replace(value, '^\s+|\s+$', '', 'g') AS l FROM mo_code_lines) WHERE strpos(l, ' ') > 0))) GROUP BY source),
 r AS (SELECT source, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT *, 'crimes_2010_2019' AS source FROM crimes_2010_2019 UNION ALL BY NAME SELECT *, 'crimes_2020_2025' AS source FROM crimes_2020_2025)) d WHERE d.source = s.source) AS n FROM (SELECT *, 'crimes_2010_2019' AS source FROM crimes_2010_2019 UNION ALL BY NAME SELECT *, 'crimes_2020_2025' AS source FROM crimes_2020_2025) s GROUP BY source),
 m AS (SELECT b.*, coalesce(u.n, 0) AS unknown_code, coalesce(r.n, 0) AS repeated_row FROM b LEFT JOIN u USING (source) LEFT JOIN r USING (source))
 SELECT source, "check", CAST(n_bad AS BIGINT) AS n_bad, n_rows FROM m
 UNPIVOT (n_bad FOR "check" IN (bad_date, no_area, no_status, bad_age, no_location, unknown_area, unknown_code, repeated_row))
