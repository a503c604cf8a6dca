-- Six (dimension, position, score) rows per supplier, in weight order.
SELECT supplier, dimension, CAST(position AS INTEGER) AS position, score FROM (
    SELECT supplier, 'delivery_performance' AS dimension, 1 AS position, delivery_performance AS score FROM scorecard
    UNION ALL SELECT supplier, 'profitability', 2, profitability FROM scorecard
    UNION ALL SELECT supplier, 'volume_capability', 3, volume_capability FROM scorecard
    UNION ALL SELECT supplier, 'order_reliability', 4, order_reliability FROM scorecard
    UNION ALL SELECT supplier, 'cost_efficiency', 5, cost_efficiency FROM scorecard
    UNION ALL SELECT supplier, 'product_diversity', 6, product_diversity FROM scorecard
) AS p
