-- Best-scoring supplier whose name matches 'trail' (case-insensitive search), scored against all.
SELECT supplier, overall_score, grade, risk_level, delivery_performance, profitability, volume_capability,
    order_reliability, cost_efficiency, product_diversity, total_orders, total_revenue, avg_shipping_days, late_delivery_rate
FROM scorecard
WHERE regexp_matches(supplier, 'trail', 'i')
ORDER BY overall_score DESC NULLS LAST, supplier ASC
LIMIT 1
