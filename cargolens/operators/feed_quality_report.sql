-- Missing and unreadable values per column of the feed, and the lines dropped for them.
SELECT name AS "column", count(*) AS total_rows, count_if(missing) AS missing, count_if(NOT missing AND unreadable) AS unreadable,
    CASE WHEN name IN ('order_date', 'revenue') THEN count_if(missing OR unreadable) ELSE 0 END AS dropped
FROM (
    SELECT name, value IS NULL OR value IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') AS missing,
        CASE WHEN name IN ('order_date', 'shipping_date') THEN coalesce(
                CASE WHEN regexp_full_match(value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(value, '%m/%d/%Y %H:%M') END,
                CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(value, '%Y-%m-%d %H:%M:%S') END,
                CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(value, '%Y-%m-%d') END
            ) IS NULL
            WHEN name IN ('unit_price', 'revenue', 'profit', 'benefit', 'total_price', 'discount_percent', 'profit_margin', 'latitude', 'longitude')
                THEN NOT number
            WHEN name IN ('order_id', 'late_delivery', 'quantity', 'actual_shipping_days', 'scheduled_shipping_days')
                THEN NOT number OR TRY_CAST(value AS DOUBLE) <> floor(TRY_CAST(value AS DOUBLE))
            ELSE false END AS unreadable
    FROM (
        SELECT *, regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS number
        FROM order_feed UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    )
)
GROUP BY name
