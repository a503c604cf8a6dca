-- Closing stock per category and day; a missing closing is filled for up to 30 days.
-- Every pair is looked up for every day, which the operator avoids.
SELECT d.day AS date, c.category, CAST(sum(c.on_hand) AS BIGINT) AS on_hand, CAST(sum(c.on_order) AS BIGINT) AS on_order,
    count(*) AS items, count_if(c.day < d.day) AS carried
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM stock_counts) AS d
JOIN (
    SELECT *, lead(day) OVER (PARTITION BY warehouse, product_id ORDER BY day) AS next
    FROM (
        SELECT * FROM stock_counts
        QUALIFY row_number() OVER (PARTITION BY warehouse, product_id, day ORDER BY taken_at DESC, snapshot_id DESC) = 1
    ) AS closings
) AS c ON d.day >= c.day AND d.day <= c.day + 30 AND (c.next IS NULL OR d.day < c.next)
GROUP BY d.day, c.category
