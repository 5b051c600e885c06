SELECT * FROM {survival_steps} WHERE dimension IN ('region', 'risk_tier')
