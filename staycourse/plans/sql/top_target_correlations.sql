SELECT
    row_number() OVER (ORDER BY round(abs(r), 12) DESC, variable_a)::INTEGER AS rank,
    variable_a AS variable,
    r,
    if(r > 0, 'risk factor', 'protective') AS direction
FROM {correlation_matrix}
WHERE variable_b = 'dropout_label' AND variable_a <> 'dropout_label' AND r IS NOT NULL
QUALIFY rank <= 8
