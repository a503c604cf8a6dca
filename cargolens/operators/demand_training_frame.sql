-- The 29 demand features as doubles plus the label; rows with any null removed.
SELECT * FROM (
    SELECT series, order_date, demand,
        CAST(revenue AS DOUBLE) AS revenue, CAST(num_orders AS DOUBLE) AS num_orders,
        CAST(avg_price AS DOUBLE) AS avg_price, CAST(avg_discount AS DOUBLE) AS avg_discount,
        CAST(lag(demand, 1) OVER w AS DOUBLE) AS demand_lag_1,
        CAST(lag(demand, 7) OVER w AS DOUBLE) AS demand_lag_7,
        CAST(lag(demand, 14) OVER w AS DOUBLE) AS demand_lag_14,
        CAST(lag(demand, 28) OVER w AS DOUBLE) AS demand_lag_28,
        avg(demand) OVER w7 AS demand_rolling_mean_7, coalesce(stddev_samp(demand) OVER w7, 0.0) AS demand_rolling_std_7,
        avg(demand) OVER w14 AS demand_rolling_mean_14, coalesce(stddev_samp(demand) OVER w14, 0.0) AS demand_rolling_std_14,
        avg(demand) OVER w30 AS demand_rolling_mean_30, coalesce(stddev_samp(demand) OVER w30, 0.0) AS demand_rolling_std_30,
        CAST(year(order_date) AS DOUBLE) AS year,
        CAST(month(order_date) AS DOUBLE) AS month,
        CAST(quarter(order_date) AS DOUBLE) AS quarter,
        CAST(isodow(order_date) - 1 AS DOUBLE) AS day_of_week,
        CAST(dayofyear(order_date) AS DOUBLE) AS day_of_year,
        CAST(weekofyear(order_date) AS DOUBLE) AS week_of_year,
        CAST(isodow(order_date) >= 6 AS DOUBLE) AS is_weekend,
        CAST(day(order_date) = 1 AS DOUBLE) AS is_month_start,
        CAST(order_date = last_day(order_date) AS DOUBLE) AS is_month_end,
        CAST(order_date = CAST(date_trunc('quarter', order_date) AS DATE) AS DOUBLE) AS is_quarter_start,
        CAST(month(order_date) IN (11, 12) AS DOUBLE) AS is_holiday_season,
        sin(2 * pi() * month(order_date) / 12) + 0.0 AS month_sin,
        cos(2 * pi() * month(order_date) / 12) + 0.0 AS month_cos,
        sin(2 * pi() * (isodow(order_date) - 1) / 7) + 0.0 AS dow_sin,
        cos(2 * pi() * (isodow(order_date) - 1) / 7) + 0.0 AS dow_cos
    FROM daily
    WINDOW w AS (PARTITION BY series ORDER BY order_date),
           w7 AS (PARTITION BY series ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w14 AS (PARTITION BY series ORDER BY order_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
           w30 AS (PARTITION BY series ORDER BY order_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
) AS f
WHERE COLUMNS(*) IS NOT NULL
