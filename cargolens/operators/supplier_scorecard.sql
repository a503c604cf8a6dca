-- Supplier scorecard: measures, six scores, weighted score, grade, risk level and rank.
WITH stats AS (
    SELECT department AS supplier,
        count(*) AS total_orders, coalesce(sum(revenue), 0.0) AS total_revenue, coalesce(sum(profit), 0.0) AS total_profit,
        avg(unit_price) AS avg_unit_price, avg(profit_margin) AS avg_profit_margin,
        avg(actual_shipping_days) AS avg_shipping_days, avg(scheduled_shipping_days) AS avg_scheduled_days,
        avg(late_delivery) AS late_delivery_rate, avg(delivery_delay_days) AS avg_delay,
        CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity, count(DISTINCT product_category) AS num_categories,
        avg(discount_percent) AS avg_discount
    FROM lines GROUP BY department
),
spread AS (
    SELECT min(coalesce(avg_profit_margin, 0.0)) AS m_lo, max(coalesce(avg_profit_margin, 0.0)) AS m_hi,
        min(total_quantity) AS q_lo, max(total_quantity) AS q_hi, min(avg_discount) AS d_lo, max(avg_discount) AS d_hi,
        min(num_categories) AS c_lo, max(num_categories) AS c_hi
    FROM stats
),
scored AS (
    SELECT s.*,
        1.0 - late_delivery_rate AS delivery_performance,
        CASE WHEN m_hi = m_lo THEN 0.5 ELSE (coalesce(avg_profit_margin, 0.0) - m_lo) / (m_hi - m_lo) END AS profitability,
        CASE WHEN q_hi = q_lo THEN 0.0 ELSE (total_quantity - q_lo) / (q_hi - q_lo) END AS volume_capability,
        CASE WHEN avg_delay IS NULL OR avg_scheduled_days IS NULL THEN NULL
             ELSE least(greatest(1.0 - greatest(avg_delay, 0.0) / greatest(avg_scheduled_days, 1.0), 0.0), 1.0) END AS order_reliability,
        CASE WHEN avg_discount IS NULL THEN NULL WHEN d_hi = d_lo THEN 0.5 ELSE 1.0 - (avg_discount - d_lo) / (d_hi - d_lo) END AS cost_efficiency,
        CASE WHEN c_hi = c_lo THEN 0.0 ELSE (num_categories - c_lo) / (c_hi - c_lo) END AS product_diversity
    FROM stats AS s, spread
),
overall AS (
    SELECT *, 0.0 + 0.3 * delivery_performance + 0.2 * profitability + 0.15 * volume_capability
        + 0.15 * order_reliability + 0.1 * cost_efficiency + 0.1 * product_diversity AS overall_score
    FROM scored
)
SELECT supplier, total_orders, total_revenue, total_profit, avg_unit_price, avg_profit_margin, avg_shipping_days,
    avg_scheduled_days, late_delivery_rate, avg_delay, total_quantity, num_categories, avg_discount,
    delivery_performance, profitability, volume_capability, order_reliability, cost_efficiency, product_diversity,
    overall_score,
    CASE WHEN overall_score > 0 AND overall_score <= 0.3 THEN 'Critical' WHEN overall_score > 0.3 AND overall_score <= 0.5 THEN 'High'
         WHEN overall_score > 0.5 AND overall_score <= 0.65 THEN 'Medium' WHEN overall_score > 0.65 AND overall_score <= 0.8 THEN 'Low'
         WHEN overall_score > 0.8 AND overall_score <= 1.0 THEN 'Very Low' END AS risk_level,
    CASE WHEN overall_score > 0 AND overall_score <= 0.3 THEN 'F' WHEN overall_score > 0.3 AND overall_score <= 0.5 THEN 'D'
         WHEN overall_score > 0.5 AND overall_score <= 0.65 THEN 'C' WHEN overall_score > 0.65 AND overall_score <= 0.8 THEN 'B'
         WHEN overall_score > 0.8 AND overall_score <= 1.0 THEN 'A' END AS grade,
    CAST(row_number() OVER (ORDER BY overall_score DESC NULLS LAST, supplier ASC) AS INTEGER) AS rank
FROM overall
