-- Clean lines of the last 90 days before the latest order timestamp.
SELECT * FROM lines
WHERE order_date >= (SELECT max(order_date) FROM lines) - INTERVAL 90 DAY
