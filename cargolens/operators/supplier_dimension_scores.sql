-- The six 0-1 dimension scores per supplier.
SELECT supplier, delivery_performance, profitability, volume_capability, order_reliability, cost_efficiency, product_diversity
FROM scorecard
