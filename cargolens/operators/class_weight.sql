-- Training class counts after the stratified split and the late-class weight.
-- Test rows per class: floor of t n_c / n, plus one for the classes with the
-- largest remainders (ties: larger class, then lower label) until they sum to t = ceil(0.2 n).
WITH c AS (SELECT late_delivery AS label, count(*) AS n_c FROM lines WHERE late_delivery IS NOT NULL GROUP BY 1),
t AS (SELECT *, sum(n_c) OVER () AS n, ceil(0.2 * sum(n_c) OVER ()) AS t FROM c),
b AS (SELECT *, floor(t * n_c / n) AS base, t * n_c / n - floor(t * n_c / n) AS rem FROM t),
q AS (SELECT *, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, n_c DESC, label) <= t - sum(base) OVER () THEN 1 ELSE 0 END AS quota FROM b)
SELECT CAST(coalesce(sum(n_c - quota) FILTER (WHERE label = 0), 0) AS BIGINT) AS negatives,
    CAST(coalesce(sum(n_c - quota) FILTER (WHERE label = 1), 0) AS BIGINT) AS positives,
    coalesce(sum(n_c - quota) FILTER (WHERE label = 0), 0) / greatest(coalesce(sum(n_c - quota) FILTER (WHERE label = 1), 0), 1) AS pos_weight
FROM q
