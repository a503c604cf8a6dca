-- Per category revenue, lines, profit, mean price and late rate, ranked by revenue.
SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, product_category ASC) AS INTEGER) AS rank
FROM (
    SELECT
        product_category,
        coalesce(sum(revenue), 0.0) AS revenue,
        count(*) AS orders,
        coalesce(sum(profit), 0.0) AS profit,
        avg(unit_price) AS avg_price,
        avg(late_delivery) AS late_rate
    FROM lines
    GROUP BY product_category
) AS g
