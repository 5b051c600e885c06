WITH forms AS (
    SELECT DISTINCT *, CASE
        WHEN age BETWEEN 1 AND 25 THEN '<25'
        WHEN age BETWEEN 26 AND 35 THEN '25-35'
        WHEN age BETWEEN 36 AND 50 THEN '35-50'
        WHEN age BETWEEN 51 AND 65 THEN '50-65'
        WHEN age BETWEEN 66 AND 120 THEN '>65'
    END AS age_group
    FROM enrollment_forms
), cells AS (
    SELECT
        form_id,
        unnest(range(13)) AS place,
        unnest([
            'sex', 'region', 'education_level', 'employment_status', 'hiv_status', 'alcohol_use', 'smoking',
            'tb_type', 'drug_resistance', 'regimen', 'supporter', 'dot_method', 'age_group'
        ]) AS feature,
        unnest([
            sex, region, education_level, employment_status, hiv_status, alcohol_use, smoking,
            tb_type, drug_resistance, regimen, supporter, dot_method, age_group
        ]) AS written
    FROM forms
), coded AS (
    SELECT
        form_id,
        list(coalesce(code, 0) ORDER BY place) AS c,
        coalesce(list(cells.feature ORDER BY place) FILTER (code IS NULL), []) AS unseen
    FROM cells
    LEFT JOIN {category_codes} AS book ON book.feature = cells.feature AND level = coalesce(written, 'Unknown')
    GROUP BY form_id
)
SELECT
    form_id, c[1] AS sex_enc, c[2] AS region_enc, c[3] AS education_level_enc, c[4] AS employment_status_enc,
    c[5] AS hiv_status_enc, c[6] AS alcohol_use_enc, c[7] AS smoking_enc, c[8] AS tb_type_enc,
    c[9] AS drug_resistance_enc, c[10] AS regimen_enc, c[11] AS supporter_enc, c[12] AS dot_method_enc,
    c[13] AS age_group_enc, unseen
FROM coded
