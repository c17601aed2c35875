-- unknown_mo_codes: DuckDB statement of the expected result over the raw tables.
SELECT tok AS code, count(*) AS n FROM (SELECT unnest(list_filter(string_split(mocodes, ' '), lambda x: x <> '')) AS tok FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025)) WHERE tok NOT IN (SELECT code FROM (SELECT substr(l, 1, strpos(l, ' ') - 1) AS code, substr(l, strpos(l, ' ') + 1) AS description
   FROM (SELECT regexp_replace(value, '^\s+|\s+$', '', 'g') AS l FROM mo_code_lines) WHERE strpos(l, ' ') > 0)) GROUP BY tok
