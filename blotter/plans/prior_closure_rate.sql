-- prior_closure_rate: DuckDB statement of the expected result over the raw tables.
WITH dated AS (
  SELECT * FROM (SELECT dr_no, status_desc, upper(nullif(regexp_replace(area_name, '^\s+|\s+$', '', 'g'), '')) AS area, CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') THEN CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS report_date FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025))
  WHERE area IS NOT NULL AND report_date IS NOT NULL),
rates AS (
  SELECT area, CAST(date_trunc('month', report_date) AS DATE) AS rate_month,
    CAST(round(CAST(CAST(CAST(count(*) FILTER (status_desc NOT IN ('UNK', 'Invest Cont')) AS DOUBLE) / count(*) * 100 AS VARCHAR) AS DECIMAL(38,12)), 6) AS DOUBLE) AS closed_case_rate
  FROM dated WHERE status_desc <> '' GROUP BY ALL),
cases AS (SELECT dr_no, area, report_date FROM dated QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY report_date, area) = 1)
SELECT dr_no, c.area, report_date, rate_month, closed_case_rate
FROM cases c ASOF LEFT JOIN rates r ON c.area = r.area AND date_trunc('month', c.report_date) > r.rate_month
