-- offense_phrase_filter: DuckDB statement of the expected result over the raw tables.
SELECT dr_no, crm_cd_desc FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025) WHERE strpos(crm_cd_desc, 'AGGRAVATED ASSAULT') > 0
