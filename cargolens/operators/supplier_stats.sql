-- Twelve measures per supplier (department).
SELECT department AS supplier,
    count(*) AS total_orders, coalesce(sum(revenue), 0.0) AS total_revenue, coalesce(sum(profit), 0.0) AS total_profit,
    avg(unit_price) AS avg_unit_price, avg(profit_margin) AS avg_profit_margin,
    avg(actual_shipping_days) AS avg_shipping_days, avg(scheduled_shipping_days) AS avg_scheduled_days,
    avg(late_delivery) AS late_delivery_rate, avg(delivery_delay_days) AS avg_delay,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity, count(DISTINCT product_category) AS num_categories,
    avg(discount_percent) AS avg_discount
FROM lines
GROUP BY department
