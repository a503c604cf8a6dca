-- Pairs of products that share orders, compared with chance.
WITH baskets AS (
    SELECT DISTINCT order_id, product_id FROM lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
orders_with AS (
    SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id
),
together AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
    FROM baskets AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
    orders_together * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM together
JOIN orders_with AS a ON a.product_id = product_a
JOIN orders_with AS b ON b.product_id = product_b
