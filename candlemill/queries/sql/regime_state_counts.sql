WITH coded AS (
    SELECT codes.* EXCLUDE (trade_id), markov_state_4h, crowd_side, regime_up::INT AS regime_up
    FROM $trade_regime_codes AS codes JOIN $distinct_trades USING (trade_id)
)
SELECT regime_name, coalesce(state::VARCHAR, '<NA>') AS regime_state, count(*) AS n_trades,
       count(*) / (SELECT count(*) FROM coded) AS trade_share
FROM coded UNPIVOT INCLUDE NULLS (state FOR regime_name IN (COLUMNS(*)))
GROUP BY 1, 2
