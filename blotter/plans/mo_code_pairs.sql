-- mo_code_pairs: DuckDB statement of the expected result over the raw tables.
SELECT a.tok AS code_a, b.tok AS code_b, count(*) AS n FROM
 (SELECT rid, unnest(t) AS tok FROM (SELECT row_number() OVER () AS rid, list_distinct(list_filter(string_split(mocodes, ' '), lambda x: x <> '')) AS t FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025))) a
 JOIN (SELECT rid, unnest(t) AS tok FROM (SELECT row_number() OVER () AS rid, list_distinct(list_filter(string_split(mocodes, ' '), lambda x: x <> '')) AS t FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025))) b
 ON a.rid = b.rid AND a.tok < b.tok GROUP BY a.tok, b.tok
