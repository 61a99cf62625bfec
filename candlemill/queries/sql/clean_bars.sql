-- The last delivery of each bar as finite doubles, if its prices and volume are all there.
SELECT symbol, ts, open::DOUBLE AS open, high::DOUBLE AS high, low::DOUBLE AS low, close::DOUBLE AS close, volume,
       IF(isfinite(open_interest), open_interest, NULL) AS open_interest,
       IF(isfinite(funding_rate), funding_rate::DOUBLE, NULL) AS funding_rate
FROM $stream_bars_upsert
WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
