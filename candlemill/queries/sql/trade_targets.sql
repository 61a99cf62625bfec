SELECT trade_id, (win = 1)::INT AS y_win, (pnl_r >= 0.5)::INT AS y_good_05, (pnl_r >= 1)::INT AS y_good_10,
       coalesce(exit_final = 2, regexp_matches(lower(exit_reason), 'time|max_?hold'), false)::INT AS y_time,
       coalesce(exit_final = 1, regexp_matches(lower(exit_reason), 'tp|take|profit|trail'), false)::INT AS y_tp,
       coalesce(exit_final = 0, regexp_matches(lower(exit_reason), 'sl|stop|liq'), false)::INT AS y_sl,
       greatest(3 * y_time, 2 * y_tp, y_sl) - 1 AS y_exit_class
FROM $distinct_trades
