-- mo_code_frequency: DuckDB statement of the expected result over the raw tables.
SELECT t.code, d.description, t.n FROM (SELECT tok AS code, count(*) AS n FROM (SELECT unnest(list_distinct(list_filter(string_split(mocodes, ' '), lambda x: x <> ''))) AS tok FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025)) GROUP BY tok) t
 LEFT JOIN (SELECT code, min(description) AS description FROM (SELECT substr(l, 1, strpos(l, ' ') - 1) AS code, substr(l, strpos(l, ' ') + 1) AS description
   FROM (SELECT regexp_replace(value, '^\s+|\s+$', '', 'g') AS l FROM mo_code_lines) WHERE strpos(l, ' ') > 0) GROUP BY code) d ON t.code = d.code ORDER BY t.n DESC, t.code
