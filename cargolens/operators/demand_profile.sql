-- Per category (at least 10 lines): daily demand statistics, lead time, price, quantity and lateness.
WITH per_day AS (
    SELECT product_category AS category, CAST(order_date AS DATE) AS day, CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS demand
    FROM lines GROUP BY 1, 2
),
daily_stats AS (
    SELECT category, count(*) AS days, avg(demand) AS avg_daily_demand, coalesce(stddev_samp(demand), 0.0) AS demand_std
    FROM per_day GROUP BY category
),
line_stats AS (
    SELECT product_category AS category, count(*) AS total_orders, coalesce(sum(revenue), 0.0) AS total_revenue,
        avg(scheduled_shipping_days) AS avg_lead_time, stddev_samp(scheduled_shipping_days) AS lead_time_std,
        avg(unit_price) AS avg_unit_price, avg(quantity) AS avg_quantity, 100.0 * avg(late_delivery) AS late_delivery_rate
    FROM lines GROUP BY 1
)
SELECT l.category, l.total_orders, l.total_revenue, d.days, d.avg_daily_demand, d.demand_std,
    CASE WHEN d.avg_daily_demand > 0 THEN 100.0 * d.demand_std / d.avg_daily_demand ELSE 0.0 END AS demand_cv,
    365.0 * d.avg_daily_demand AS annual_demand,
    l.avg_lead_time, l.lead_time_std, l.avg_unit_price, l.avg_quantity, l.late_delivery_rate
FROM line_stats AS l JOIN daily_stats AS d USING (category)
WHERE l.total_orders >= 10
