-- victim_age_band_labels: DuckDB statement of the expected result over the raw tables.
SELECT dr_no, a AS victim_age, CASE WHEN a IS NULL THEN NULL WHEN a < 18 THEN 'Παιδιά' WHEN a < 25 THEN 'Νεαροί ενήλικοι' WHEN a < 65 THEN 'Ενήλικοι' ELSE 'Ηλικιωμένοι' END AS age_group FROM (SELECT dr_no, CASE WHEN regexp_full_match(regexp_replace(vict_age, '^\s+|\s+$', '', 'g'), '-?[0-9]+') THEN TRY_CAST(regexp_replace(vict_age, '^\s+|\s+$', '', 'g') AS INTEGER) END AS a FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025))
