-- zip_join_coverage: DuckDB statement of the expected result over the raw tables.
SELECT zip_code, bool_or(p) AS in_population, bool_or(i) AS in_income FROM (
 SELECT CASE WHEN length(regexp_replace(zip_code, '^\s+|\s+$', '', 'g')) < 5 THEN lpad(regexp_replace(zip_code, '^\s+|\s+$', '', 'g'), 5, '0') ELSE regexp_replace(zip_code, '^\s+|\s+$', '', 'g') END AS zip_code, true AS p, false AS i FROM census_population UNION ALL
 SELECT CASE WHEN length(regexp_replace(zip_code, '^\s+|\s+$', '', 'g')) < 5 THEN lpad(regexp_replace(zip_code, '^\s+|\s+$', '', 'g'), 5, '0') ELSE regexp_replace(zip_code, '^\s+|\s+$', '', 'g') END AS zip_code, false AS p, true AS i FROM median_income) GROUP BY zip_code
