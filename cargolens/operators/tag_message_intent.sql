-- Intent of each question from the first matching keyword group, with its period, metric and horizon.
WITH vocab AS (
    SELECT list_sort(list(DISTINCT department) FILTER (WHERE department NOT IN ('nan', ''))) AS depts FROM lines
),
msgs AS (
    SELECT message_id, t, CASE WHEN text IS NOT NULL THEN list_filter(depts, lambda x: contains(t, lower(x)))[1] END AS dept
    FROM (SELECT DISTINCT ON (message_id) message_id, text, lower(coalesce(text, '')) AS t FROM order_questions) AS m, vocab
),
grouped AS (
    SELECT *, CASE
        WHEN contains(t, 'revenue') OR contains(t, 'sales') OR contains(t, 'order') OR contains(t, 'how many') OR contains(t, 'total') THEN 1
        WHEN contains(t, 'forecast') OR contains(t, 'predict demand') OR contains(t, 'future demand') THEN 2
        WHEN contains(t, 'supplier') OR contains(t, 'vendor') OR contains(t, 'department') THEN 3
        WHEN contains(t, 'inventory') OR contains(t, 'stock') OR contains(t, 'reorder') THEN 4
        WHEN contains(t, 'delivery') OR contains(t, 'late') OR contains(t, 'delay') OR contains(t, 'shipping') THEN 5
        WHEN contains(t, 'top') OR contains(t, 'best') OR contains(t, 'worst') OR contains(t, 'ranking') THEN 6
        WHEN contains(t, 'region') OR contains(t, 'compare') OR contains(t, 'geography') OR contains(t, 'market') THEN 7
        ELSE 0 END AS g
    FROM msgs
),
tagged AS (
    SELECT *, CASE g WHEN 1 THEN 'query_data' WHEN 2 THEN 'forecast'
        WHEN 3 THEN CASE WHEN dept IS NOT NULL THEN 'analyze_supplier' ELSE 'query_data' END
        WHEN 4 THEN 'check_inventory' WHEN 5 THEN 'delivery_risk' WHEN 6 THEN 'top_products'
        WHEN 7 THEN 'compare_regions' ELSE 'help' END AS intent
    FROM grouped
)
SELECT message_id, intent,
    CASE WHEN g = 1 AND contains(t, 'year') THEN 'last_year' WHEN intent = 'query_data' THEN 'all' END AS time_period,
    CASE WHEN intent = 'top_products' THEN CASE WHEN contains(t, 'profit') THEN 'profit' ELSE 'revenue' END END AS metric,
    CASE WHEN intent = 'forecast' THEN 30 END::INTEGER AS horizon_days
FROM tagged
