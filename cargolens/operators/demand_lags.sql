-- Demand 1, 7, 14 and 28 rows earlier within each daily series.
SELECT series, order_date, demand,
    lag(demand, 1) OVER w AS demand_lag_1,
    lag(demand, 7) OVER w AS demand_lag_7,
    lag(demand, 14) OVER w AS demand_lag_14,
    lag(demand, 28) OVER w AS demand_lag_28
FROM daily
WINDOW w AS (PARTITION BY series ORDER BY order_date)
