-- closure_rate_by_age_band: DuckDB statement of the expected result over the raw tables.
SELECT age_group, count(*) AS total, CAST(round(CAST(CAST(CAST(sum(c) AS DOUBLE) / count(*) * 100 AS VARCHAR) AS DECIMAL(38,12)), 6) AS DOUBLE) AS closed_case_rate FROM (
 SELECT CASE WHEN CASE WHEN regexp_full_match(regexp_replace(vict_age, '^\s+|\s+$', '', 'g'), '-?[0-9]+') THEN TRY_CAST(regexp_replace(vict_age, '^\s+|\s+$', '', 'g') AS INTEGER) END IS NULL THEN NULL WHEN CASE WHEN regexp_full_match(regexp_replace(vict_age, '^\s+|\s+$', '', 'g'), '-?[0-9]+') THEN TRY_CAST(regexp_replace(vict_age, '^\s+|\s+$', '', 'g') AS INTEGER) END < 18 THEN 'Παιδιά' WHEN CASE WHEN regexp_full_match(regexp_replace(vict_age, '^\s+|\s+$', '', 'g'), '-?[0-9]+') THEN TRY_CAST(regexp_replace(vict_age, '^\s+|\s+$', '', 'g') AS INTEGER) END < 25 THEN 'Νεαροί ενήλικοι' WHEN CASE WHEN regexp_full_match(regexp_replace(vict_age, '^\s+|\s+$', '', 'g'), '-?[0-9]+') THEN TRY_CAST(regexp_replace(vict_age, '^\s+|\s+$', '', 'g') AS INTEGER) END < 65 THEN 'Ενήλικοι' ELSE 'Ηλικιωμένοι' END AS age_group, CASE WHEN status_desc IN ('UNK', 'Invest Cont') THEN 0 ELSE 1 END AS c FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025) WHERE status_desc IS NOT NULL AND status_desc <> '')
 WHERE age_group IS NOT NULL GROUP BY age_group
