-- mo_code_ingest: DuckDB statement of the expected result over the raw tables.
SELECT code, description FROM (SELECT substr(l, 1, strpos(l, ' ') - 1) AS code, substr(l, strpos(l, ' ') + 1) AS description
   FROM (SELECT regexp_replace(value, '^\s+|\s+$', '', 'g') AS l FROM mo_code_lines) WHERE strpos(l, ' ') > 0)
