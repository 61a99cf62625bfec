WITH clean AS (SELECT *, ts::DATE AS bar_day FROM $clean_bars),
days AS (
    SELECT symbol, bar_day, IF(count(*) OVER before = 20, max(max(high)) OVER before, NULL) AS upper_days
    FROM clean GROUP BY symbol, bar_day
    WINDOW before AS (PARTITION BY symbol ORDER BY bar_day ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, ts, IF(count(*) OVER before = 5760, max(high) OVER before, NULL) AS upper_bars, upper_days,
       coalesce(close > upper_bars, false) AS above_bars, coalesce(close > upper_days, false) AS above_days
FROM clean JOIN days USING (symbol, bar_day)
WINDOW before AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 5760 PRECEDING AND 1 PRECEDING)
