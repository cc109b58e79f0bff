SELECT respondent_id, variable, phi FROM effects
