-- The decile of every trade in every feature that can be screened.
SELECT trade_id, feature, len([t FOR t IN [t1, t2, t3, t4, t5, t6, t7, t8, t9] IF t < value])::INT AS bin
FROM $feature_values JOIN $decile_cutpoints USING (feature)
WHERE status = 'ok' AND value IS NOT NULL
