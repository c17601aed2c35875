-- income_per_person_ranking: DuckDB statement of the expected result over the raw tables.
SELECT CAST(row_number() OVER (ORDER BY income_per_person DESC, zip_code) AS INTEGER) AS rank, zip_code, income_per_person
 FROM (SELECT p.zip_code, CAST(round(CAST(CAST(i.median_income / p.average_household_size AS VARCHAR) AS DECIMAL(38,12)), 6) AS DOUBLE) AS income_per_person FROM (SELECT zip_code, s AS average_household_size FROM (SELECT CASE WHEN length(regexp_replace(zip_code, '^\s+|\s+$', '', 'g')) < 5 THEN lpad(regexp_replace(zip_code, '^\s+|\s+$', '', 'g'), 5, '0') ELSE regexp_replace(zip_code, '^\s+|\s+$', '', 'g') END AS zip_code, CASE WHEN regexp_full_match(regexp_replace(average_household_size, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(average_household_size, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS s FROM census_population) WHERE s > 0 AND NOT isnan(s)) p JOIN (SELECT zip_code, m AS median_income, community FROM (SELECT CASE WHEN length(regexp_replace(zip_code, '^\s+|\s+$', '', 'g')) < 5 THEN lpad(regexp_replace(zip_code, '^\s+|\s+$', '', 'g'), 5, '0') ELSE regexp_replace(zip_code, '^\s+|\s+$', '', 'g') END AS zip_code, CASE WHEN regexp_full_match(regexp_replace(replace(replace(estimated_median_income, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(replace(estimated_median_income, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS m, community FROM median_income) WHERE m > 0 AND NOT isnan(m)) i ON p.zip_code = i.zip_code) ORDER BY income_per_person DESC, zip_code LIMIT 10
