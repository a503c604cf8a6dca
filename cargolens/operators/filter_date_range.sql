-- Clean lines ordered from 2023-01-01 through 2023-06-30 midnight (bounds inclusive).
SELECT * FROM lines
WHERE order_date BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-06-30 00:00:00'
