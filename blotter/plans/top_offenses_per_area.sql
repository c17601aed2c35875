-- top_offenses_per_area: DuckDB statement of the expected result over the raw tables.
SELECT area_name, offense, n, CAST(rank AS INTEGER) AS rank FROM (SELECT area_name, offense, n,
 row_number() OVER (PARTITION BY area_name ORDER BY n DESC, offense) AS rank FROM (
 SELECT area_name, crm_cd_desc AS offense, count(*) AS n FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025) WHERE area_name IS NOT NULL AND crm_cd_desc IS NOT NULL GROUP BY area_name, crm_cd_desc))
 WHERE rank <= 3 ORDER BY area_name, rank
