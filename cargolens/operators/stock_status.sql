-- Current stock per category against the inventory plan.
SELECT coalesce(s.category, p.category) AS category, s.on_hand, s.on_order, p.avg_daily_demand, p.reorder_point_95, p.eoq,
    CASE WHEN p.avg_daily_demand <> 0 THEN s.on_hand / p.avg_daily_demand END AS days_of_cover,
    CASE WHEN s.on_hand + s.on_order + p.reorder_point_95 + p.eoq IS NULL THEN NULL
         WHEN s.on_hand + s.on_order < p.reorder_point_95 THEN 'Understock'
         WHEN s.on_hand + s.on_order > p.reorder_point_95 + p.eoq THEN 'Overstock'
         ELSE 'Healthy' END AS status
FROM (
    SELECT category, CAST(sum(on_hand) AS BIGINT) AS on_hand, CAST(sum(on_order) AS BIGINT) AS on_order
    FROM (
        SELECT * FROM stock_counts
        QUALIFY row_number() OVER (PARTITION BY warehouse, product_id ORDER BY taken_at DESC, snapshot_id DESC) = 1
    ) AS latest
    GROUP BY category
) AS s
FULL JOIN plan AS p ON s.category = p.category
