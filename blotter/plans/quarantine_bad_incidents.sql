-- quarantine_bad_incidents: DuckDB statement of the expected result over the raw tables.
SELECT dr_no, len(r) = 0 AS valid, r AS reasons FROM (SELECT dr_no, list_filter([CASE WHEN (CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') THEN CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) END) IS NULL THEN 'bad_date' END, CASE WHEN (area_name IS NULL OR area_name = '') THEN 'no_area' END, CASE WHEN (status_desc IS NULL OR status_desc = '') THEN 'no_status' END, CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(vict_age, '^\s+|\s+$', '', 'g'), '-?[0-9]+') THEN TRY_CAST(regexp_replace(vict_age, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL THEN 'bad_age' END, CASE WHEN ((CASE WHEN regexp_full_match(regexp_replace(lat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(lon, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lon, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(lat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = 0 OR (CASE WHEN regexp_full_match(regexp_replace(lon, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(lon, '^\s+|\s+$', '', 'g') AS DOUBLE) END) = 0) THEN 'no_location' END], lambda x: x IS NOT NULL) AS r FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025))
