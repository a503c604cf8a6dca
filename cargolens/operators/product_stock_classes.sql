-- Revenue class and demand steadiness of every product.
WITH sold AS (
    SELECT product_id, date_trunc('month', order_date) AS month, revenue, quantity FROM lines WHERE product_id IS NOT NULL
),
months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM sold
),
products AS (
    SELECT product_id, round_even(sum(revenue), 2) AS revenue FROM sold GROUP BY product_id
),
demand AS (
    SELECT product_id, count(*) AS n, avg(units) AS mean, stddev_samp(units) AS spread
    FROM (
        SELECT p.product_id, m.month, coalesce(sum(s.quantity), 0) AS units
        FROM products AS p CROSS JOIN months AS m
        LEFT JOIN sold AS s ON s.product_id = p.product_id AND s.month = m.month
        GROUP BY 1, 2
    ) AS filled
    GROUP BY product_id
),
ranked AS (
    SELECT *, row_number() OVER best_first AS rank,
        coalesce(sum(CAST(revenue AS DECIMAL(30, 2))) OVER (best_first ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS better,
        sum(CAST(revenue AS DECIMAL(30, 2))) OVER () AS everything
    FROM products
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
),
measured AS (
    SELECT r.product_id, r.revenue, CAST(r.rank AS INTEGER) AS rank,
        CASE WHEN everything > 0 THEN CAST(better AS DOUBLE) / CAST(everything AS DOUBLE) END AS share_before,
        CASE WHEN n > 1 AND mean > 0 THEN 100.0 * spread / mean END AS demand_cv
    FROM ranked AS r JOIN demand AS d USING (product_id)
)
SELECT product_id, revenue, rank, share_before,
    CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' WHEN share_before IS NOT NULL THEN 'C' END AS value_class,
    demand_cv,
    CASE WHEN demand_cv < 30 THEN 'X' WHEN demand_cv > 80 THEN 'Z' WHEN demand_cv IS NOT NULL THEN 'Y' END AS demand_class
FROM measured
