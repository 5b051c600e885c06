SELECT table_name, row_id AS key_value, count(*) AS n_rows
FROM {row_links}
GROUP BY table_name, row_id
HAVING count(*) > 1 OR row_id IS NULL
