SELECT *, unnest(IF(risk_on = 1, ['all', 'risk_on'], ['all'])) AS scope_name FROM $model_scores
