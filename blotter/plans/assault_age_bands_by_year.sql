-- assault_age_bands_by_year: DuckDB statement of the expected result over the raw tables.
SELECT year, age_group, count(*) AS n FROM (SELECT CAST(year(CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') THEN CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) END) AS INTEGER) AS year, CASE WHEN CASE WHEN regexp_full_match(regexp_replace(vict_age, '^\s+|\s+$', '', 'g'), '-?[0-9]+') THEN TRY_CAST(regexp_replace(vict_age, '^\s+|\s+$', '', 'g') AS INTEGER) END IS NULL THEN NULL WHEN CASE WHEN regexp_full_match(regexp_replace(vict_age, '^\s+|\s+$', '', 'g'), '-?[0-9]+') THEN TRY_CAST(regexp_replace(vict_age, '^\s+|\s+$', '', 'g') AS INTEGER) END < 18 THEN 'Παιδιά' WHEN CASE WHEN regexp_full_match(regexp_replace(vict_age, '^\s+|\s+$', '', 'g'), '-?[0-9]+') THEN TRY_CAST(regexp_replace(vict_age, '^\s+|\s+$', '', 'g') AS INTEGER) END < 25 THEN 'Νεαροί ενήλικοι' WHEN CASE WHEN regexp_full_match(regexp_replace(vict_age, '^\s+|\s+$', '', 'g'), '-?[0-9]+') THEN TRY_CAST(regexp_replace(vict_age, '^\s+|\s+$', '', 'g') AS INTEGER) END < 65 THEN 'Ενήλικοι' ELSE 'Ηλικιωμένοι' END AS age_group FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025)
 WHERE crm_cd_desc LIKE '%AGGRAVATED ASSAULT%') WHERE year IS NOT NULL AND age_group IS NOT NULL GROUP BY year, age_group ORDER BY year, n DESC, age_group
