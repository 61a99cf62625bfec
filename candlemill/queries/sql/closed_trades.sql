SELECT * FROM $distinct_trades WHERE year(exit_ts) > 2000
