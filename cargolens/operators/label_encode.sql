-- Codes of each categorical delivery input: position of the value among the column's sorted distinct values.
WITH v AS (
    SELECT DISTINCT 'product_category' AS "column", product_category AS value FROM lines
    UNION SELECT DISTINCT 'region', region FROM lines
    UNION SELECT DISTINCT 'shipping_mode', shipping_mode FROM lines
    UNION SELECT DISTINCT 'customer_segment', customer_segment FROM lines
    UNION SELECT DISTINCT 'department', department FROM lines
)
SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code FROM v
