SELECT symbol, timeframe, to_timestamp(floor(epoch(bar.ts) / width) * width) AS ts, arg_min(open, bar.ts) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, bar.ts) AS close, sum(volume) AS volume, count(*) AS n_bars
FROM $clean_bars AS bar, (VALUES ('15m', 900), ('1h', 3600), ('4h', 14400), ('1d', 86400)) AS frames(timeframe, width)
GROUP BY 1, 2, 3
