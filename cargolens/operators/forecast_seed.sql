-- Forecast starting state: 90 future days per series with calendar features,
-- the last row's same-day measures and the last 30 demands in date order.
WITH last_rows AS (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY order_date DESC) AS back FROM frame
),
state AS (
    SELECT series,
        max(order_date) AS last_day,
        arg_max(revenue, order_date) AS revenue, arg_max(num_orders, order_date) AS num_orders,
        arg_max(avg_price, order_date) AS avg_price, arg_max(avg_discount, order_date) AS avg_discount,
        list(CAST(demand AS DOUBLE) ORDER BY order_date) AS history
    FROM last_rows WHERE back <= 30
    GROUP BY series
),
days AS (
    SELECT s.*, CAST(step AS INTEGER) AS step, CAST(s.last_day + CAST(step AS INTEGER) AS DATE) AS date
    FROM state AS s, range(1, 91) AS r(step)
)
SELECT series, step, date, revenue, num_orders, avg_price, avg_discount,
    CAST(year(date) AS DOUBLE) AS year, CAST(month(date) AS DOUBLE) AS month, CAST(quarter(date) AS DOUBLE) AS quarter,
    CAST(isodow(date) - 1 AS DOUBLE) AS day_of_week, CAST(dayofyear(date) AS DOUBLE) AS day_of_year,
    CAST(weekofyear(date) AS DOUBLE) AS week_of_year, CAST(isodow(date) >= 6 AS DOUBLE) AS is_weekend,
    CAST(day(date) = 1 AS DOUBLE) AS is_month_start, CAST(date = last_day(date) AS DOUBLE) AS is_month_end,
    CAST(date = CAST(date_trunc('quarter', date) AS DATE) AS DOUBLE) AS is_quarter_start,
    CAST(month(date) IN (11, 12) AS DOUBLE) AS is_holiday_season,
    sin(2 * pi() * month(date) / 12) + 0.0 AS month_sin, cos(2 * pi() * month(date) / 12) + 0.0 AS month_cos,
    sin(2 * pi() * (isodow(date) - 1) / 7) + 0.0 AS dow_sin, cos(2 * pi() * (isodow(date) - 1) / 7) + 0.0 AS dow_cos,
    history
FROM days
