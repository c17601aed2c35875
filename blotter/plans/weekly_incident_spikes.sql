-- weekly_incident_spikes: DuckDB statement of the expected result over the raw tables.
WITH counts AS (
  SELECT area, CAST(date_trunc('week', day) AS DATE) AS week, count(DISTINCT dr_no) AS n
  FROM (SELECT dr_no, upper(nullif(regexp_replace(area_name, '^\s+|\s+$', '', 'g'), '')) AS area, CASE WHEN regexp_full_match(date_occ, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') THEN CAST(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS day FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025))
  WHERE area IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
spans AS (SELECT area, min(week) AS first, max(week) AS last FROM counts GROUP BY area),
calendar AS (SELECT area, first, CAST(unnest(generate_series(first, last, INTERVAL 7 DAY)) AS DATE) AS week FROM spans),
complete AS (SELECT area, week, first, coalesce(n, 0) AS n FROM calendar LEFT JOIN counts USING (area, week)),
based AS (
  SELECT area, week, n, sum(n) OVER past AS s, sum(n * n) OVER past AS q FROM complete
  WINDOW past AS (PARTITION BY area ORDER BY week ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING)
  QUALIFY week - first >= 364)
SELECT area, week, n, CAST(s AS DOUBLE) / 52 AS baseline_mean, sqrt(CAST(52 * q - s * s AS DOUBLE)) / 52 AS baseline_sd
FROM based WHERE 52 * n > s AND (52 * n - s) * (52 * n - s) > 9 * (52 * q - s * s)
