-- Narrow by category 'kayak', then region 'midlands', then mode 'teleport'; skip steps that empty the rows.
WITH a AS (SELECT * FROM lines WHERE regexp_matches(product_category, 'kayak', 'i')),
a2 AS (SELECT * FROM a UNION ALL SELECT * FROM lines WHERE (SELECT count(*) FROM a) = 0),
b AS (SELECT * FROM a2 WHERE regexp_matches(region, 'midlands', 'i')),
b2 AS (SELECT * FROM b UNION ALL SELECT * FROM a2 WHERE (SELECT count(*) FROM b) = 0),
c AS (SELECT * FROM b2 WHERE regexp_matches(shipping_mode, 'teleport', 'i')),
c2 AS (SELECT * FROM c UNION ALL SELECT * FROM b2 WHERE (SELECT count(*) FROM c) = 0)
SELECT * FROM c2
