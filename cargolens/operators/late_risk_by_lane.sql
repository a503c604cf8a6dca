-- Monthly late rate, mean delay and lines per (region, shipping mode), with a trend against the lane's previous month.
WITH lanes AS (
    SELECT region, shipping_mode, CAST(date_trunc('month', order_date) AS DATE) AS month,
        count(*) AS lines, avg(late_delivery) AS late_rate, avg(delivery_delay_days) AS avg_delay_days
    FROM lines GROUP BY 1, 2, 3
),
p AS (SELECT *, lag(late_rate) OVER (PARTITION BY region, shipping_mode ORDER BY month) AS prev_late_rate FROM lanes)
SELECT *, CASE WHEN late_rate - prev_late_rate > 0.05 THEN 'worse' WHEN late_rate - prev_late_rate < -0.05 THEN 'better'
               WHEN late_rate - prev_late_rate IS NOT NULL THEN 'steady' END AS trend
FROM p
