-- incident_master_merge: DuckDB statement of the expected result over the raw tables.
SELECT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_desc, weapon_used_cd, weapon_desc, status, status_desc, location, cross_street, lat, lon FROM (SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY prio, date_rptd NULLS FIRST, date_occ NULLS FIRST, time_occ NULLS FIRST, area NULLS FIRST, area_name NULLS FIRST, rpt_dist_no NULLS FIRST, crm_cd NULLS FIRST, crm_cd_desc NULLS FIRST, mocodes NULLS FIRST, vict_age NULLS FIRST, vict_sex NULLS FIRST, vict_descent NULLS FIRST, premis_desc NULLS FIRST, weapon_used_cd NULLS FIRST, weapon_desc NULLS FIRST, status NULLS FIRST, status_desc NULLS FIRST, location NULLS FIRST, cross_street NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST) AS rn FROM (
 SELECT *, 1 AS prio FROM crimes_2010_2019 UNION ALL BY NAME SELECT *, 0 AS prio FROM crimes_2020_2025)) WHERE rn = 1
