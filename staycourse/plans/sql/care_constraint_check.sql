SELECT table_name, column_name, rule, count(*) FILTER (broken) AS n_violations, min(row_id) FILTER (broken) AS first_id
FROM {rule_results}
WHERE table_name <> 'patients'
GROUP BY ALL
