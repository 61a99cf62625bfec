SELECT symbol, ts, * EXCLUDE (symbol, ts) FROM bars QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, ts)
