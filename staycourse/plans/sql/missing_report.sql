WITH filled AS (
    UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM {master_table})
    ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_filled
)
SELECT
    column_name,
    n_rows - n_filled AS n_missing,
    round_even(1000 * n_missing / n_rows, 0) / 10 AS missing_pct,
    row_number() OVER (ORDER BY n_filled, column_name)::INTEGER AS rank
FROM filled
WHERE n_filled < n_rows
