-- Late rate, mean delay and risk level of lines like a Trail Running order to Westvale by Same Day.
WITH a AS (SELECT * FROM lines WHERE regexp_matches(product_category, 'Trail Running', 'i')),
a2 AS (SELECT * FROM a UNION ALL SELECT * FROM lines WHERE (SELECT count(*) FROM a) = 0),
b AS (SELECT * FROM a2 WHERE regexp_matches(region, 'Westvale', 'i')),
b2 AS (SELECT * FROM b UNION ALL SELECT * FROM a2 WHERE (SELECT count(*) FROM b) = 0),
c AS (SELECT * FROM b2 WHERE regexp_matches(shipping_mode, 'Same Day', 'i')),
c2 AS (SELECT * FROM c UNION ALL SELECT * FROM b2 WHERE (SELECT count(*) FROM c) = 0),
r AS (
    SELECT avg(late_delivery) AS late_probability, avg(delivery_delay_days) AS avg_delay_days, count(*) AS matching_orders FROM c2
),
lv AS (
    SELECT *, CASE WHEN late_probability > 0.5 THEN 'High' WHEN late_probability > 0.3 THEN 'Medium' ELSE 'Low' END AS risk_level FROM r
)
SELECT late_probability, avg_delay_days, matching_orders, risk_level,
    CASE risk_level
        WHEN 'High' THEN 'Late deliveries are common for orders like this: choose a faster shipping mode and tell the customer to expect a delay.'
        WHEN 'Medium' THEN 'Some orders like this arrive late: watch the shipment and keep the customer informed.'
        ELSE 'Orders like this usually arrive on time: the standard shipping plan is fine.' END AS recommendation
FROM lv
