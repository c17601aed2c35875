-- incident_sequence_per_area: DuckDB statement of the expected result over the raw tables.
SELECT area_name, dr_no, reported_date, CAST(row_number() OVER (PARTITION BY area_name ORDER BY reported_date, dr_no) AS INTEGER) AS seq
 FROM (SELECT area_name, dr_no, CASE WHEN regexp_full_match(date_rptd, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') THEN CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS reported_date FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025)) WHERE area_name IS NOT NULL AND reported_date IS NOT NULL
