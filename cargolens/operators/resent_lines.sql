-- Lines sent more than once, compared over all columns.
SELECT order_item_id, count(*) AS times_sent, count(DISTINCT whole) AS versions, list_sort(list(DISTINCT order_status)) AS statuses,
    sum(revenue) - max(revenue) AS extra_revenue
FROM (SELECT order_item_id, order_status, revenue, CAST(l AS VARCHAR) AS whole FROM lines AS l)
WHERE order_item_id IS NOT NULL
GROUP BY order_item_id
HAVING count(*) > 1
