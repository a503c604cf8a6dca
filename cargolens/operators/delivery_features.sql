-- The 17 late-delivery features (nulls as 0 after the products) and the label per labelled line.
WITH v AS (
    SELECT DISTINCT 'product_category' AS col, product_category AS value FROM lines
    UNION SELECT DISTINCT 'region', region FROM lines
    UNION SELECT DISTINCT 'shipping_mode', shipping_mode FROM lines
    UNION SELECT DISTINCT 'customer_segment', customer_segment FROM lines
    UNION SELECT DISTINCT 'department', department FROM lines
),
codes AS (SELECT col, value, row_number() OVER (PARTITION BY col ORDER BY value) - 1 AS code FROM v)
SELECT l.order_item_id,
    coalesce(CAST(l.unit_price AS DOUBLE), 0.0) AS unit_price,
    coalesce(CAST(l.quantity AS DOUBLE), 0.0) AS quantity,
    coalesce(CAST(l.revenue AS DOUBLE), 0.0) AS revenue,
    coalesce(CAST(l.discount_percent AS DOUBLE), 0.0) AS discount_percent,
    coalesce(CAST(l.profit_margin AS DOUBLE), 0.0) AS profit_margin,
    coalesce(CAST(l.scheduled_shipping_days AS DOUBLE), 0.0) AS scheduled_shipping_days,
    coalesce(CAST(l.order_month AS DOUBLE), 0.0) AS order_month,
    coalesce(CAST(l.order_quarter AS DOUBLE), 0.0) AS order_quarter,
    coalesce(CAST(l.order_day_of_week AS DOUBLE), 0.0) AS order_day_of_week,
    CAST((SELECT code FROM codes WHERE col = 'product_category' AND value = l.product_category) AS DOUBLE) AS product_category_code,
    CAST((SELECT code FROM codes WHERE col = 'region' AND value = l.region) AS DOUBLE) AS region_code,
    CAST((SELECT code FROM codes WHERE col = 'shipping_mode' AND value = l.shipping_mode) AS DOUBLE) AS shipping_mode_code,
    CAST((SELECT code FROM codes WHERE col = 'customer_segment' AND value = l.customer_segment) AS DOUBLE) AS customer_segment_code,
    CAST((SELECT code FROM codes WHERE col = 'department' AND value = l.department) AS DOUBLE) AS department_code,
    coalesce(l.unit_price * l.quantity, 0.0) AS price_x_quantity,
    coalesce(l.discount_percent * l.unit_price, 0.0) AS discount_x_price,
    coalesce(CAST(l.scheduled_shipping_days AS DOUBLE) * l.quantity, 0.0) AS scheduled_x_quantity,
    CAST(l.late_delivery AS INTEGER) AS label
FROM lines AS l
WHERE l.late_delivery IS NOT NULL
