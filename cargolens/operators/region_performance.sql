-- Per market region revenue, lines, profit, mean shipping days and late rate, ranked by revenue.
SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, region ASC) AS INTEGER) AS rank
FROM (
    SELECT
        region,
        coalesce(sum(revenue), 0.0) AS revenue,
        count(*) AS orders,
        coalesce(sum(profit), 0.0) AS profit,
        avg(actual_shipping_days) AS avg_shipping,
        avg(late_delivery) AS late_rate
    FROM lines
    GROUP BY region
) AS g
