-- Portfolio risk: supplier count, mean score, best and worst supplier, suppliers per risk level.
SELECT count(*) AS total_entities,
    round_even(avg(overall_score), 3) AS avg_score,
    coalesce(arg_min(supplier, rank), 'N/A') AS best,
    coalesce(arg_max(supplier, rank), 'N/A') AS worst,
    count(*) FILTER (WHERE risk_level = 'Critical') AS critical,
    count(*) FILTER (WHERE risk_level = 'High') AS high,
    count(*) FILTER (WHERE risk_level = 'Medium') AS medium,
    count(*) FILTER (WHERE risk_level = 'Low') AS low,
    count(*) FILTER (WHERE risk_level = 'Very Low') AS very_low
FROM scorecard
