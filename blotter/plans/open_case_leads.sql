-- open_case_leads: DuckDB statement of the expected result over the raw tables.
WITH cases AS (
  SELECT dr_no, coalesce(bool_or(status_desc <> '' AND status_desc NOT IN ('UNK', 'Invest Cont')), false) AS closed,
    coalesce(bool_or(status_desc IN ('UNK', 'Invest Cont')), false) AS unsolved,
    list_sort(list_distinct(list_filter(flatten(list(string_split(coalesce(mocodes, ''), ' '))), lambda x: x <> ''))) AS codes
  FROM (SELECT * FROM crimes_2010_2019 UNION ALL BY NAME SELECT * FROM crimes_2020_2025) GROUP BY dr_no),
pairs AS (
  SELECT a.dr_no, b.dr_no AS lead_dr_no, len(list_intersect(a.codes, b.codes)) AS shared,
    len(a.codes) + len(b.codes) - len(list_intersect(a.codes, b.codes)) AS either
  FROM cases a JOIN cases b ON b.closed AND NOT a.closed AND a.unsolved AND len(a.codes) >= 3 AND len(b.codes) >= 3
    AND 4 * len(b.codes) >= 3 * len(a.codes) AND 3 * len(b.codes) <= 4 * len(a.codes) AND list_has_any(a.codes, b.codes))
SELECT dr_no, CAST(row_number() OVER (PARTITION BY dr_no ORDER BY shared / either DESC, lead_dr_no) AS INTEGER) AS rank, lead_dr_no, shared / either AS similarity
FROM pairs WHERE 4 * shared >= 3 * either
QUALIFY rank <= 3
