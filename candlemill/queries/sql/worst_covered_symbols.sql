SELECT symbol, n_rows, sum(n_missing) / sum(n_rows) AS mean_missing_rate
FROM $trade_missingness
WHERE grain = 'symbol' AND column_name IN (SELECT feature FROM $feature_values)
GROUP BY symbol, n_rows
ORDER BY mean_missing_rate DESC, symbol
LIMIT 50
