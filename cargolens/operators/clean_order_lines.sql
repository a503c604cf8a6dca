-- Clean order lines from the all-text order_feed export (DuckDB reference).
-- Missing tokens become null, dimensions are stripped (missing -> 'nan'),
-- numbers and dates are parsed strictly, and lines without a readable
-- order date or revenue are dropped.
SELECT
    order_id,
    order_date,
    shipping_date,
    product_category,
    product_name,
    department,
    region,
    sub_region,
    customer_segment,
    shipping_mode,
    order_status,
    delivery_status,
    late_delivery,
    quantity,
    unit_price,
    revenue,
    profit,
    benefit,
    total_price,
    actual_shipping_days,
    scheduled_shipping_days,
    discount_percent,
    profit_margin,
    customer_city,
    customer_country,
    order_country,
    latitude,
    longitude,
    payment_type,
    CAST(year(order_date) AS INTEGER) AS order_year,
    CAST(month(order_date) AS INTEGER) AS order_month,
    CAST(quarter(order_date) AS INTEGER) AS order_quarter,
    CAST(isodow(order_date) - 1 AS INTEGER) AS order_day_of_week,
    actual_shipping_days - scheduled_shipping_days AS delivery_delay_days,
    order_item_id,
    customer_id,
    customer_street,
    customer_state,
    customer_zipcode,
    product_id,
    product_image,
    order_zipcode
FROM (
  SELECT
    CASE WHEN NOT (f.order_id IS NULL OR f.order_id = '' OR f.order_id IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND regexp_full_match(f.order_id, '[+-]?[0-9]{1,19}') THEN TRY_CAST(f.order_id AS BIGINT) WHEN NOT (f.order_id IS NULL OR f.order_id = '' OR f.order_id IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND regexp_full_match(f.order_id, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(f.order_id AS DOUBLE) = floor(TRY_CAST(f.order_id AS DOUBLE)) AND abs(TRY_CAST(f.order_id AS DOUBLE)) < 9007199254740992.0 THEN CAST(TRY_CAST(f.order_id AS DOUBLE) AS BIGINT) END AS order_id,
    CASE WHEN regexp_full_match(f.order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(f.order_date, '%m/%d/%Y %H:%M') WHEN regexp_full_match(f.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f.order_date, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(f.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(f.order_date, '%Y-%m-%d') END AS order_date,
    CASE WHEN regexp_full_match(f.shipping_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(f.shipping_date, '%m/%d/%Y %H:%M') WHEN regexp_full_match(f.shipping_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f.shipping_date, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(f.shipping_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(f.shipping_date, '%Y-%m-%d') END AS shipping_date,
    CASE WHEN (f.product_category IS NULL OR f.product_category = '' OR f.product_category IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) THEN 'nan' ELSE regexp_replace(f.product_category, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS product_category,
    CASE WHEN (f.product_name IS NULL OR f.product_name = '' OR f.product_name IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) THEN 'nan' ELSE regexp_replace(f.product_name, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS product_name,
    CASE WHEN (f.department IS NULL OR f.department = '' OR f.department IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) THEN 'nan' ELSE regexp_replace(f.department, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS department,
    CASE WHEN (f.region IS NULL OR f.region = '' OR f.region IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) THEN 'nan' ELSE regexp_replace(f.region, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS region,
    CASE WHEN NOT (f.sub_region IS NULL OR f.sub_region = '' OR f.sub_region IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) THEN f.sub_region END AS sub_region,
    CASE WHEN (f.customer_segment IS NULL OR f.customer_segment = '' OR f.customer_segment IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) THEN 'nan' ELSE regexp_replace(f.customer_segment, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS customer_segment,
    CASE WHEN (f.shipping_mode IS NULL OR f.shipping_mode = '' OR f.shipping_mode IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) THEN 'nan' ELSE regexp_replace(f.shipping_mode, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS shipping_mode,
    CASE WHEN (f.order_status IS NULL OR f.order_status = '' OR f.order_status IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) THEN 'nan' ELSE regexp_replace(f.order_status, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS order_status,
    CASE WHEN (f.delivery_status IS NULL OR f.delivery_status = '' OR f.delivery_status IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) THEN 'nan' ELSE regexp_replace(f.delivery_status, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS delivery_status,
    CASE WHEN NOT (f.late_delivery IS NULL OR f.late_delivery = '' OR f.late_delivery IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND regexp_full_match(f.late_delivery, '[+-]?[0-9]{1,19}') THEN TRY_CAST(f.late_delivery AS INTEGER) WHEN NOT (f.late_delivery IS NULL OR f.late_delivery = '' OR f.late_delivery IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND regexp_full_match(f.late_delivery, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(f.late_delivery AS DOUBLE) = floor(TRY_CAST(f.late_delivery AS DOUBLE)) AND abs(TRY_CAST(f.late_delivery AS DOUBLE)) < 2147483648.0 THEN CAST(TRY_CAST(f.late_delivery AS DOUBLE) AS INTEGER) END AS late_delivery,
    CASE WHEN NOT (f.quantity IS NULL OR f.quantity = '' OR f.quantity IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND regexp_full_match(f.quantity, '[+-]?[0-9]{1,19}') THEN TRY_CAST(f.quantity AS INTEGER) WHEN NOT (f.quantity IS NULL OR f.quantity = '' OR f.quantity IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND regexp_full_match(f.quantity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(f.quantity AS DOUBLE) = floor(TRY_CAST(f.quantity AS DOUBLE)) AND abs(TRY_CAST(f.quantity AS DOUBLE)) < 2147483648.0 THEN CAST(TRY_CAST(f.quantity AS DOUBLE) AS INTEGER) END AS quantity,
    CASE WHEN NOT (f.unit_price IS NULL OR f.unit_price = '' OR f.unit_price IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND regexp_full_match(f.unit_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f.unit_price AS DOUBLE) END AS unit_price,
    CASE WHEN NOT (f.revenue IS NULL OR f.revenue = '' OR f.revenue IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND regexp_full_match(f.revenue, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f.revenue AS DOUBLE) END AS revenue,
    CASE WHEN NOT (f.profit IS NULL OR f.profit = '' OR f.profit IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND regexp_full_match(f.profit, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f.profit AS DOUBLE) END AS profit,
    CASE WHEN NOT (f.benefit IS NULL OR f.benefit = '' OR f.benefit IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND regexp_full_match(f.benefit, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f.benefit AS DOUBLE) END AS benefit,
    CASE WHEN NOT (f.total_price IS NULL OR f.total_price = '' OR f.total_price IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND regexp_full_match(f.total_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f.total_price AS DOUBLE) END AS total_price,
    CASE WHEN NOT (f.actual_shipping_days IS NULL OR f.actual_shipping_days = '' OR f.actual_shipping_days IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND regexp_full_match(f.actual_shipping_days, '[+-]?[0-9]{1,19}') THEN TRY_CAST(f.actual_shipping_days AS INTEGER) WHEN NOT (f.actual_shipping_days IS NULL OR f.actual_shipping_days = '' OR f.actual_shipping_days IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND regexp_full_match(f.actual_shipping_days, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(f.actual_shipping_days AS DOUBLE) = floor(TRY_CAST(f.actual_shipping_days AS DOUBLE)) AND abs(TRY_CAST(f.actual_shipping_days AS DOUBLE)) < 2147483648.0 THEN CAST(TRY_CAST(f.actual_shipping_days AS DOUBLE) AS INTEGER) END AS actual_shipping_days,
    CASE WHEN NOT (f.scheduled_shipping_days IS NULL OR f.scheduled_shipping_days = '' OR f.scheduled_shipping_days IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND regexp_full_match(f.scheduled_shipping_days, '[+-]?[0-9]{1,19}') THEN TRY_CAST(f.scheduled_shipping_days AS INTEGER) WHEN NOT (f.scheduled_shipping_days IS NULL OR f.scheduled_shipping_days = '' OR f.scheduled_shipping_days IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND regexp_full_match(f.scheduled_shipping_days, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(f.scheduled_shipping_days AS DOUBLE) = floor(TRY_CAST(f.scheduled_shipping_days AS DOUBLE)) AND abs(TRY_CAST(f.scheduled_shipping_days AS DOUBLE)) < 2147483648.0 THEN CAST(TRY_CAST(f.scheduled_shipping_days AS DOUBLE) AS INTEGER) END AS scheduled_shipping_days,
    CASE WHEN NOT (f.discount_percent IS NULL OR f.discount_percent = '' OR f.discount_percent IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND regexp_full_match(f.discount_percent, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f.discount_percent AS DOUBLE) END AS discount_percent,
    CASE WHEN NOT (f.profit_margin IS NULL OR f.profit_margin = '' OR f.profit_margin IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND regexp_full_match(f.profit_margin, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f.profit_margin AS DOUBLE) END AS profit_margin,
    CASE WHEN NOT (f.customer_city IS NULL OR f.customer_city = '' OR f.customer_city IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) THEN f.customer_city END AS customer_city,
    CASE WHEN NOT (f.customer_country IS NULL OR f.customer_country = '' OR f.customer_country IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) THEN f.customer_country END AS customer_country,
    CASE WHEN NOT (f.order_country IS NULL OR f.order_country = '' OR f.order_country IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) THEN f.order_country END AS order_country,
    CASE WHEN NOT (f.latitude IS NULL OR f.latitude = '' OR f.latitude IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND regexp_full_match(f.latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f.latitude AS DOUBLE) END AS latitude,
    CASE WHEN NOT (f.longitude IS NULL OR f.longitude = '' OR f.longitude IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND regexp_full_match(f.longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f.longitude AS DOUBLE) END AS longitude,
    CASE WHEN NOT (f.payment_type IS NULL OR f.payment_type = '' OR f.payment_type IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) THEN f.payment_type END AS payment_type,
    CASE WHEN NOT (f.order_item_id IS NULL OR f.order_item_id = '' OR f.order_item_id IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) THEN f.order_item_id END AS order_item_id,
    CASE WHEN NOT (f.customer_id IS NULL OR f.customer_id = '' OR f.customer_id IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) THEN f.customer_id END AS customer_id,
    CASE WHEN NOT (f.customer_street IS NULL OR f.customer_street = '' OR f.customer_street IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) THEN f.customer_street END AS customer_street,
    CASE WHEN NOT (f.customer_state IS NULL OR f.customer_state = '' OR f.customer_state IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) THEN f.customer_state END AS customer_state,
    CASE WHEN NOT (f.customer_zipcode IS NULL OR f.customer_zipcode = '' OR f.customer_zipcode IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) THEN f.customer_zipcode END AS customer_zipcode,
    CASE WHEN NOT (f.product_id IS NULL OR f.product_id = '' OR f.product_id IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) THEN f.product_id END AS product_id,
    CASE WHEN NOT (f.product_image IS NULL OR f.product_image = '' OR f.product_image IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) THEN f.product_image END AS product_image,
    CASE WHEN NOT (f.order_zipcode IS NULL OR f.order_zipcode = '' OR f.order_zipcode IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) THEN f.order_zipcode END AS order_zipcode
  FROM order_feed AS f
) AS typed
WHERE order_date IS NOT NULL AND revenue IS NOT NULL
