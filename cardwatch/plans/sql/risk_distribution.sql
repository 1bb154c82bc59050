SELECT band, ['low', 'medium', 'high', 'critical'][band] AS label, CAST(count(*) AS BIGINT) AS n_days
FROM (SELECT CASE WHEN risk_score < 10 THEN 1 WHEN risk_score < 30 THEN 2 WHEN risk_score < 50 THEN 3 ELSE 4 END AS band FROM scored)
GROUP BY band
