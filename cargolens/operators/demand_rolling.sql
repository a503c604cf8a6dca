-- Trailing mean and sample std of demand over 7, 14 and 30 rows, current row included.
SELECT series, order_date, demand,
    avg(demand) OVER w7 AS demand_rolling_mean_7, coalesce(stddev_samp(demand) OVER w7, 0.0) AS demand_rolling_std_7,
    avg(demand) OVER w14 AS demand_rolling_mean_14, coalesce(stddev_samp(demand) OVER w14, 0.0) AS demand_rolling_std_14,
    avg(demand) OVER w30 AS demand_rolling_mean_30, coalesce(stddev_samp(demand) OVER w30, 0.0) AS demand_rolling_std_30
FROM daily
WINDOW w7 AS (PARTITION BY series ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w14 AS (PARTITION BY series ORDER BY order_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY series ORDER BY order_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
