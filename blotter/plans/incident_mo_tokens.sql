-- incident_mo_tokens: DuckDB statement of the expected result over the raw tables.
SELECT dr_no, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS code FROM (SELECT dr_no, list_filter(string_split(mocodes, ' '), lambda x: x <> '') AS t FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025))
