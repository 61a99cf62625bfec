SELECT feature, max(score_abs) AS score_abs
FROM $univariate_screen
GROUP BY feature
ORDER BY 2 DESC, feature
LIMIT 10
