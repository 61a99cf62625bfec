-- Every stored trade row, with non-finite numbers as null.
SELECT trade_id, variant, symbol, entry_ts, exit_ts, side, exit_reason, win, exit_final, pullback_type, entry_rule,
       break_len, regime_up, markov_state_4h, trend_regime_1d, vol_regime_1d, regime_code_1d, crowd_side,
       nullif(nullif(nullif(COLUMNS(* EXCLUDE (
           trade_id, variant, symbol, entry_ts, exit_ts, side, exit_reason, win, exit_final, pullback_type, entry_rule,
           break_len, regime_up, markov_state_4h, trend_regime_1d, vol_regime_1d, regime_code_1d, crowd_side
       )), 'nan'::DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)
FROM trades
