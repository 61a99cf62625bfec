-- Each distinct trade's class of exit and the measures by which exits are judged.
SELECT trade_id, pnl_r, mae_over_atr, mfe_over_atr,
       CASE WHEN exit_reason ILIKE '%time%' THEN 'TIME' WHEN exit_reason ILIKE '%sl%' THEN 'SL'
            WHEN exit_reason ILIKE '%tp%' THEN 'TP' WHEN exit_final = 2 THEN 'TIME' WHEN exit_final = 0 THEN 'SL'
            WHEN exit_final = 1 THEN 'TP' ELSE 'OTHER' END AS exit_class,
       (epoch_us(exit_ts) - epoch_us(entry_ts)) / 3.6e9 AS hours_in_trade,
       mfe_over_atr * atr_at_entry / nullif(abs(tp - entry), 0) AS mfe_frac_tp,
       mae_over_atr * atr_at_entry / nullif(abs(entry - sl), 0) AS mae_frac_sl
FROM $distinct_trades
