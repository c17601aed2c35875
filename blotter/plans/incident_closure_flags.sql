-- incident_closure_flags: DuckDB statement of the expected result over the raw tables.
SELECT dr_no, status_desc, CASE WHEN status_desc IN ('UNK', 'Invest Cont') THEN 0 ELSE 1 END AS is_closed FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025) WHERE status_desc IS NOT NULL AND status_desc <> ''
