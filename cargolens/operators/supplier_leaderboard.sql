-- Suppliers by rank with overall score, grade and band (>= 0.7 strong, >= 0.5 fair, else weak).
SELECT rank, supplier, overall_score, grade,
    CASE WHEN overall_score >= 0.7 THEN 'strong' WHEN overall_score >= 0.5 THEN 'fair'
         WHEN overall_score IS NOT NULL THEN 'weak' END AS band
FROM scorecard
