-- One row per distinct trade and numeric feature, nulls included.
SELECT trade_id, feature, value
FROM $distinct_trades
UNPIVOT INCLUDE NULLS (value FOR feature IN (
    rs_pct, atr_pct, rsi_1h, adx_1h, vol_mult, break_dist_atr, days_since_prev_break, consolidation_range_atr,
    prior_1d_ret, rv_3d, oi_pct_1d, oi_z_7d, est_leverage, crowded_long, funding_rate, funding_z_7d,
    funding_rollsum_3d, funding_oi_div, lead_funding_rate, lead_vol_level, lead_trend_slope, bench_funding_rate,
    bench_vol_level, bench_trend_slope, bench_macd_hist_4h
))
