-- Questions per intent, and how many name a known category, department or shipping mode.
SELECT i.intent, count(a.message_id) AS questions, count(a.message_id) / nullif(sum(count(a.message_id)) OVER (), 0) AS share,
    count(a.category) AS with_category, count(a.department) AS with_department, count(a.shipping_mode) AS with_mode,
    count(coalesce(a.category, a.department, a.shipping_mode)) AS with_any,
    CAST(row_number() OVER (ORDER BY count(a.message_id) DESC, i.intent) AS INTEGER) AS rank
FROM (SELECT unnest(['query_data', 'forecast', 'analyze_supplier', 'check_inventory', 'delivery_risk', 'top_products', 'compare_regions', 'help']) AS intent) AS i
LEFT JOIN (SELECT t.message_id, t.intent, e.category, e.department, e.shipping_mode FROM question_tags AS t JOIN question_entities AS e USING (message_id)) AS a ON a.intent = i.intent
GROUP BY i.intent
