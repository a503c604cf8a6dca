-- Calendar attributes of each series day (weekday Monday 0, ISO week).
SELECT series, order_date,
    CAST(year(order_date) AS INTEGER) AS year,
    CAST(month(order_date) AS INTEGER) AS month,
    CAST(quarter(order_date) AS INTEGER) AS quarter,
    CAST(isodow(order_date) - 1 AS INTEGER) AS day_of_week,
    CAST(dayofyear(order_date) AS INTEGER) AS day_of_year,
    CAST(weekofyear(order_date) AS INTEGER) AS week_of_year,
    CAST(isodow(order_date) >= 6 AS INTEGER) AS is_weekend,
    CAST(day(order_date) = 1 AS INTEGER) AS is_month_start,
    CAST(order_date = last_day(order_date) AS INTEGER) AS is_month_end,
    CAST(order_date = CAST(date_trunc('quarter', order_date) AS DATE) AS INTEGER) AS is_quarter_start,
    CAST(month(order_date) IN (11, 12) AS INTEGER) AS is_holiday_season
FROM daily
