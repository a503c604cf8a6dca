-- Stock counts that have a figure, with their day and clean category.
SELECT snapshot_id, warehouse, product_id, taken_at, CAST(taken_at AS DATE) AS day, on_hand, coalesce(on_order, 0) AS on_order,
    CASE WHEN (f.product_category IS NULL OR f.product_category = '' OR f.product_category IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) THEN 'nan' ELSE regexp_replace(f.product_category, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS category
FROM stock_snapshots AS f
WHERE on_hand IS NOT NULL
