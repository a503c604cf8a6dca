-- Sine and cosine of month (period 12) and weekday (period 7); negative zero as 0.
SELECT series, order_date,
    sin(2 * pi() * month(order_date) / 12) + 0.0 AS month_sin,
    cos(2 * pi() * month(order_date) / 12) + 0.0 AS month_cos,
    sin(2 * pi() * (isodow(order_date) - 1) / 7) + 0.0 AS dow_sin,
    cos(2 * pi() * (isodow(order_date) - 1) / 7) + 0.0 AS dow_cos
FROM daily
