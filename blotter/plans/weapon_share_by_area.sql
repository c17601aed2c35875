-- weapon_share_by_area: DuckDB statement of the expected result over the raw tables.
SELECT area, count(DISTINCT dr_no) AS n_incidents, count(DISTINCT CASE WHEN w THEN dr_no END) AS n_weapon,
 CAST(round(CAST(CAST(CAST(count(DISTINCT CASE WHEN w THEN dr_no END) AS DOUBLE) / count(DISTINCT dr_no) * 100 AS VARCHAR) AS DECIMAL(38,12)), 6) AS DOUBLE) AS weapon_share FROM (
 SELECT upper(area_name) AS area, dr_no, len(list_intersect(list_filter(string_split(mocodes, ' '), lambda x: x <> ''), (SELECT list(code) FROM (SELECT code, description FROM (SELECT substr(l, 1, strpos(l, ' ') - 1) AS code, substr(l, strpos(l, ' ') + 1) AS description
   FROM (SELECT regexp_replace(value, '^\s+|\s+$', '', 'g') AS l FROM mo_code_lines) WHERE strpos(l, ' ') > 0) WHERE lower(description) LIKE '%gun%' OR lower(description) LIKE '%weapon%')))) > 0 AS w
 FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025) WHERE area_name IS NOT NULL) GROUP BY area
