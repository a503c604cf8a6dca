-- Revenue of the last 365 days' lines whose category contains 'trail'; no row when none match.
SELECT 'revenue' AS metric, CAST(coalesce(sum(revenue), 0.0) AS DOUBLE) AS value
FROM lines
WHERE order_date >= (SELECT max(order_date) FROM lines) - INTERVAL 365 DAY
  AND regexp_matches(product_category, 'trail', 'i')
HAVING count(*) > 0
