-- Every plan category's EOQ, 95 percent safety stock, demand, lateness band and chart position.
SELECT category, eoq, safety_stock_95, avg_daily_demand, late_delivery_rate,
    CASE WHEN late_delivery_rate > 55 THEN 'High' WHEN late_delivery_rate > 45 THEN 'Medium' ELSE 'Low' END AS late_band,
    count(*) OVER () AS total_categories,
    CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS chart_rank
FROM plan
