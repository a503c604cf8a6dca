-- Per shipping mode lines, revenue, mean shipping days and late rate, ranked by lines.
SELECT *, CAST(row_number() OVER (ORDER BY orders DESC, shipping_mode ASC) AS INTEGER) AS rank
FROM (
    SELECT
        shipping_mode,
        count(*) AS orders,
        coalesce(sum(revenue), 0.0) AS revenue,
        avg(actual_shipping_days) AS avg_shipping_days,
        avg(late_delivery) AS late_rate,
        100.0 * avg(late_delivery) AS late_pct
    FROM lines
    GROUP BY shipping_mode
) AS g
