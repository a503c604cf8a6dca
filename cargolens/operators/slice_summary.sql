-- Summary of all lines, as no period or pattern is given; no row without lines.
WITH s AS (
    SELECT * FROM lines
),
cat AS (SELECT product_category AS v FROM s GROUP BY 1 ORDER BY count(*) DESC, v ASC LIMIT 1),
reg AS (SELECT region AS v FROM s GROUP BY 1 ORDER BY count(*) DESC, v ASC LIMIT 1)
SELECT count(*) AS total_orders,
    coalesce(sum(revenue), 0.0) AS total_revenue,
    coalesce(sum(profit), 0.0) AS total_profit,
    avg(revenue) AS avg_order_value,
    100.0 * avg(late_delivery) AS late_delivery_rate,
    avg(actual_shipping_days) AS avg_shipping_days,
    (SELECT v FROM cat) AS top_category,
    (SELECT v FROM reg) AS top_region,
    CAST(min(order_date) AS DATE) AS first_date,
    CAST(max(order_date) AS DATE) AS last_date
FROM s
HAVING count(*) > 0
