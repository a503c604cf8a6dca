-- On-time percentage against the target of 85, with its gauge band.
SELECT
    on_time_pct,
    85.0 AS target,
    on_time_pct - 85.0 AS gap,
    CASE WHEN on_time_pct < 60 THEN '0-60' WHEN on_time_pct < 80 THEN '60-80'
         WHEN on_time_pct IS NOT NULL THEN '80-100' END AS band
FROM (SELECT 100.0 * (1.0 - avg(late_delivery)) AS on_time_pct FROM lines) AS t
