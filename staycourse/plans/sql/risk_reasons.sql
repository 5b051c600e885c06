WITH found AS (
    SELECT DISTINCT form_id, [message FOR message IN [
        if(distance_km > 20, 'High distance: ' || round_even(distance_km::DOUBLE, 0)::BIGINT || ' km', NULL),
        if(hiv_status = 'Positive', 'HIV co-infection', NULL),
        if(alcohol_use = 'Heavy', 'Heavy alcohol use', NULL),
        if(attendance < 70, 'Low attendance: ' || round_even(attendance, 0)::BIGINT || '%', NULL),
        if(drug_resistance IN ('MDR', 'XDR'), 'Drug resistance: ' || drug_resistance, NULL),
        if(previous_tb, 'Previous TB (relapse)', NULL),
        if(supporter = 'None', 'No DOT supporter assigned', NULL),
        if(education_level IN ('None', 'No Formal'), 'No formal education', NULL)
    ] IF message IS NOT NULL] AS messages
    FROM (
        SELECT *, if(visits_scheduled > 0, 100 * visits_attended::BIGINT / visits_scheduled, NULL) AS attendance
        FROM enrollment_forms
    )
)
SELECT
    form_id,
    if(len(messages) = 0, ['No significant risk factors detected'], messages[1:5]) AS reasons,
    len(messages)::INTEGER AS n_factors
FROM found
