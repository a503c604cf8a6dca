-- Revenue, lines, profit and mean line value per calendar month of order date.
SELECT
    CAST(date_trunc('month', order_date) AS DATE) AS month,
    coalesce(sum(revenue), 0.0) AS revenue,
    count(*) AS orders,
    coalesce(sum(profit), 0.0) AS profit,
    avg(revenue) AS avg_order_value
FROM lines
GROUP BY 1
