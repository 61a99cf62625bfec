WITH measured AS (
    SELECT symbol, ts, volume, count(*) OVER history AS n, quantile_cont(volume, [0.5, 0.95]) OVER history AS q
    FROM $clean_bars
    WINDOW history AS (PARTITION BY symbol ORDER BY ts ROWS 8639 PRECEDING)
)
SELECT symbol, ts, IF(n >= 864, q[1], NULL) AS median_volume, volume / nullif(median_volume, 0) AS vol_mult,
       IF(n >= 2160, q[2], NULL) AS q95_volume, n >= 2160 AND volume >= 2 * q[1] AS spike_multiple,
       -- Interpolating between two equal volumes can land a last digit above them.
       n >= 2160 AND volume >= q[2] * (1 - 1e-15) AS spike_quantile
FROM measured
