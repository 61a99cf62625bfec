SELECT DISTINCT * FROM $finite_trades
