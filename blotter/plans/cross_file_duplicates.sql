-- cross_file_duplicates: DuckDB statement of the expected result over the raw tables.
SELECT dr_no, CAST(sum(e) AS BIGINT) AS n_early, CAST(sum(l) AS BIGINT) AS n_late FROM (
 SELECT dr_no, 1 AS e, 0 AS l FROM crimes_2010_2019 UNION ALL SELECT dr_no, 0, 1 FROM crimes_2020_2025) GROUP BY dr_no HAVING sum(e) + sum(l) >= 2
