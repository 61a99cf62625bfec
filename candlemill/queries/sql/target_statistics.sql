SELECT target_name, coalesce(flag::VARCHAR, '<NA>') AS target_value, count(*) AS n_trades,
       count(*) / (SELECT count(DISTINCT trade_id) FROM trades) AS rate
FROM $trade_targets UNPIVOT INCLUDE NULLS (flag FOR target_name IN (COLUMNS(* EXCLUDE (trade_id))))
GROUP BY 1, 2
