-- case_mix_closure_ratio: DuckDB statement of the expected result over the raw tables.
WITH cases AS (
  SELECT * FROM (SELECT CAST(year(CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') THEN CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) END) AS INTEGER) AS year, area_name AS precinct, crm_cd,
    CAST(status_desc NOT IN ('UNK', 'Invest Cont') AS INTEGER) AS closed
    FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025) WHERE area_name <> '' AND status_desc <> '') WHERE year IS NOT NULL),
expected AS (SELECT *, avg(closed) OVER (PARTITION BY year, crm_cd) AS share FROM cases)
SELECT year, precinct, count(*) AS total, CAST(sum(closed) AS BIGINT) AS closed, sum(share) AS expected_closed,
  CASE WHEN sum(share) > 0 THEN sum(closed) / sum(share) END AS closure_ratio
FROM expected GROUP BY year, precinct
