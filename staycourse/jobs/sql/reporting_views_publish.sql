SELECT 'patient_analytics' AS view_name, count(*) AS n_rows, 43 AS n_columns FROM {patient_analytics}
UNION ALL SELECT 'dashboard_kpis', count(*), 6 FROM {dashboard_kpis}
UNION ALL SELECT 'dropout_by_region', count(*), 7 FROM {dropout_by_region}
UNION ALL SELECT 'high_risk_patients', count(*), 11 FROM {high_risk_patients}
