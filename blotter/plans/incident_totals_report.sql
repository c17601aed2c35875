-- incident_totals_report: DuckDB statement of the expected result over the raw tables.
SELECT CASE GROUPING(year, area, offense) WHEN 7 THEN 'total' WHEN 3 THEN 'year' WHEN 5 THEN 'area' WHEN 6 THEN 'offense'
    WHEN 1 THEN 'year+area' WHEN 2 THEN 'year+offense' WHEN 4 THEN 'area+offense' ELSE 'year+area+offense' END AS level,
  year, area, offense, count(DISTINCT dr_no) AS n
FROM (SELECT dr_no, CAST(year(CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') THEN CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) END) AS INTEGER) AS year,
  upper(nullif(regexp_replace(area_name, '^\s+|\s+$', '', 'g'), '')) AS area, nullif(crm_cd_desc, '') AS offense FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025))
GROUP BY CUBE (year, area, offense)
