-- Daily demand per category series and the ALL total: units, revenue, lines, mean price and discount.
WITH tagged AS (
    SELECT product_category AS series, CAST(order_date AS DATE) AS order_date, quantity, revenue, unit_price, discount_percent FROM lines
    UNION ALL
    SELECT 'ALL' AS series, CAST(order_date AS DATE) AS order_date, quantity, revenue, unit_price, discount_percent FROM lines
)
SELECT
    series,
    order_date,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS demand,
    coalesce(sum(revenue), 0.0) AS revenue,
    count(*) AS num_orders,
    avg(unit_price) AS avg_price,
    avg(discount_percent) AS avg_discount
FROM tagged
GROUP BY series, order_date
