WITH latest AS (
    SELECT signal_id, symbol, ts AS entry_ts, vol_spike::INT AS vol_spike,
           IF(isfinite(COLUMNS('^(entry|atr|atr_1h|break_level|rs_pct)\z')),
               COLUMNS('^(entry|atr|atr_1h|break_level|rs_pct)\z'), NULL)
    FROM signals QUALIFY signal_id = max(signal_id) OVER (PARTITION BY symbol, ts)
)
SELECT trade_id, signal_id, entry_ts, atr / nullif(latest.entry, 0) AS atr_pct,
       (latest.entry - break_level) / nullif(atr_1h, 0) AS break_dist_atr, coalesce(latest.rs_pct, -1) AS rs_pct,
       vol_spike,
       hour(entry_ts)::INT AS entry_hour, (isodow(entry_ts) - 1)::INT AS entry_dow,
       round(sin(2 * pi() * entry_hour / 24), 9) + 0 AS hour_sin,
       round(cos(2 * pi() * entry_hour / 24), 9) + 0 AS hour_cos,
       coalesce(pnl_r >= 0, false)::INT AS y_pnl_pos,
       coalesce(exit_reason IN ('tp_final', 'trail'), false)::INT AS y_hit_tp,
       coalesce(mfe_over_atr >= 2, false)::INT AS y_mfe,
       pow(0.5, (max(epoch(entry_ts)) OVER () - epoch(entry_ts)) / 86400 / 180) AS sample_weight
FROM $distinct_trades JOIN latest USING (symbol, entry_ts)
