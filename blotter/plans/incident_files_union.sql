-- incident_files_union: DuckDB statement of the expected result over the raw tables.
SELECT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_desc, weapon_used_cd, weapon_desc, status, status_desc, location, cross_street, lat, lon FROM crimes_2010_2019 UNION ALL SELECT dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_desc, weapon_used_cd, weapon_desc, status, status_desc, location, cross_street, lat, lon FROM crimes_2020_2025
