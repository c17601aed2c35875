-- status_changes_between_files: DuckDB statement of the expected result over the raw tables.
SELECT e.dr_no, e.s AS early_status, l.s AS late_status FROM (SELECT DISTINCT dr_no, status_desc AS s FROM crimes_2010_2019) e
 JOIN (SELECT DISTINCT dr_no, status_desc AS s FROM crimes_2020_2025) l ON e.dr_no = l.dr_no WHERE e.s IS DISTINCT FROM l.s
