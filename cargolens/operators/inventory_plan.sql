-- Inventory plan per category: profile, EOQ, safety stock and reorder points at 95 and 99 percent.
WITH per_day AS (
    SELECT product_category AS category, CAST(order_date AS DATE) AS day, CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS demand
    FROM lines GROUP BY 1, 2
),
daily_stats AS (
    SELECT category, avg(demand) AS mu, coalesce(stddev_samp(demand), 0.0) AS sigma FROM per_day GROUP BY category
),
line_stats AS (
    SELECT product_category AS category, count(*) AS total_orders, coalesce(sum(revenue), 0.0) AS total_revenue,
        avg(scheduled_shipping_days) AS lt, stddev_samp(scheduled_shipping_days) AS lt_std,
        avg(unit_price) AS price, avg(quantity) AS qty, 100.0 * avg(late_delivery) AS late
    FROM lines GROUP BY 1
),
p AS (
    SELECT l.*, d.mu, d.sigma, CASE WHEN d.mu > 0 THEN 100.0 * d.sigma / d.mu ELSE 0.0 END AS cv, 365.0 * d.mu AS d_annual,
        CASE WHEN lt * sigma * sigma + mu * mu * lt_std * lt_std >= 0 THEN sqrt(lt * sigma * sigma + mu * mu * lt_std * lt_std) END AS root
    FROM line_stats AS l JOIN daily_stats AS d USING (category)
    WHERE l.total_orders >= 10
),
q AS (
    SELECT *,
        CASE WHEN price IS NULL THEN NULL WHEN d_annual <= 0 OR price * 0.2 <= 0 THEN 0.0
             ELSE round_even(sqrt(2.0 * d_annual * 50.0 / (price * 0.2)), 0) END AS eoq
    FROM p
)
SELECT category, total_orders,
    round_even(total_revenue, 2) AS total_revenue,
    round_even(mu, 1) AS avg_daily_demand,
    round_even(sigma, 1) AS demand_std,
    round_even(cv, 1) AS demand_cv,
    round_even(d_annual, 0) AS annual_demand,
    round_even(price, 2) AS avg_unit_price,
    round_even(lt, 1) AS avg_lead_time,
    eoq,
    round_even(1.6448536269514715 * root, 0) AS safety_stock_95,
    round_even(mu * lt + 1.6448536269514715 * root, 0) AS reorder_point_95,
    round_even(2.3263478740408408 * root, 0) AS safety_stock_99,
    round_even(mu * lt + 2.3263478740408408 * root, 0) AS reorder_point_99,
    round_even(late, 1) AS late_delivery_rate,
    CASE WHEN eoq > 0 AND qty > 1.5 * eoq THEN 'High' WHEN eoq > 0 AND qty > eoq THEN 'Medium' ELSE 'Low' END AS overstock_risk
FROM q
