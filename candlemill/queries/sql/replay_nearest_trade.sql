SELECT signal_id, count(trade_id) OVER (PARTITION BY signal_id) AS n_candidates, trade_id,
       coalesce(trade.rsi_1h, IF(isfinite(signals.rsi_1h), signals.rsi_1h, NULL)) AS rsi_1h,
       coalesce(trade.adx_1h, IF(isfinite(signals.adx_1h), signals.adx_1h, NULL)) AS adx_1h,
       coalesce(trade.vol_mult, IF(isfinite(signals.vol_mult), signals.vol_mult, NULL)) AS vol_mult,
       coalesce(trade.oi_z_7d, IF(isfinite(signals.oi_z_7d), signals.oi_z_7d, NULL)) AS oi_z_7d
FROM signals LEFT JOIN $distinct_trades AS trade
    ON upper(trim(signals.symbol)) = upper(trim(trade.symbol)) AND floor(epoch(ts) / 300) = floor(epoch(entry_ts) / 300)
QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY abs(trade.entry - signals.entry) NULLS LAST, trade_id) = 1
