-- clean_population: DuckDB statement of the expected result over the raw tables.
SELECT zip_code, average_household_size FROM (SELECT zip_code, s AS average_household_size FROM (SELECT CASE WHEN length(regexp_replace(zip_code, '^\s+|\s+$', '', 'g')) < 5 THEN lpad(regexp_replace(zip_code, '^\s+|\s+$', '', 'g'), 5, '0') ELSE regexp_replace(zip_code, '^\s+|\s+$', '', 'g') END AS zip_code, CASE WHEN regexp_full_match(regexp_replace(average_household_size, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(average_household_size, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS s FROM census_population) WHERE s > 0 AND NOT isnan(s))
