-- Headline KPIs of all lines, as no filter is given.
SELECT
    count(*) AS total_orders,
    coalesce(sum(revenue), 0.0) AS total_revenue,
    coalesce(sum(profit), 0.0) AS total_profit,
    avg(revenue) AS avg_order_value,
    100.0 * (1.0 - avg(late_delivery)) AS on_time_rate,
    avg(actual_shipping_days) AS avg_shipping_days,
    coalesce(100.0 * count(*) FILTER (WHERE order_status = 'CANCELED') / nullif(count(*), 0), 0.0) AS cancellation_rate,
    coalesce(100.0 * count(*) FILTER (WHERE order_status = 'SUSPECTED_FRAUD') / nullif(count(*), 0), 0.0) AS fraud_rate,
    100.0 * avg(discount_percent) AS avg_discount
FROM lines
