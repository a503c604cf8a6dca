-- Revenue share of each of the top 20 categories among those 20.
SELECT CAST(rank AS INTEGER) AS rank, product_category, revenue, revenue / sum(revenue) OVER () AS share
FROM (
    SELECT product_category, revenue, row_number() OVER (ORDER BY revenue DESC, product_category ASC) AS rank
    FROM (SELECT product_category, coalesce(sum(revenue), 0.0) AS revenue FROM lines GROUP BY product_category) AS g
) AS r
WHERE rank <= 20
