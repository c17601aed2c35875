-- clean_income: DuckDB statement of the expected result over the raw tables.
SELECT zip_code, median_income FROM (SELECT zip_code, m AS median_income, community FROM (SELECT CASE WHEN length(regexp_replace(zip_code, '^\s+|\s+$', '', 'g')) < 5 THEN lpad(regexp_replace(zip_code, '^\s+|\s+$', '', 'g'), 5, '0') ELSE regexp_replace(zip_code, '^\s+|\s+$', '', 'g') END AS zip_code, CASE WHEN regexp_full_match(regexp_replace(replace(replace(estimated_median_income, '$', ''), ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(replace(estimated_median_income, '$', ''), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS m, community FROM median_income) WHERE m > 0 AND NOT isnan(m))
