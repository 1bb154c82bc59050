WITH c AS (
    SELECT u.credit_score, ((2 * 10000 * e.n_errors + e.n_txn) // (2 * e.n_txn)) AS pct_hundredths
    FROM client_errors e JOIN users_clean u ON e.client_id = u.user_id
    WHERE e.n_txn >= 50 AND u.credit_score IS NOT NULL
), b AS (
    SELECT CASE WHEN credit_score < 600 THEN 1 WHEN credit_score < 700 THEN 2 WHEN credit_score < 800 THEN 3 ELSE 4 END AS band, pct_hundredths FROM c
)
SELECT CAST(band AS INTEGER) AS band, ['<600', '600-700', '700-800', '>=800'][band] AS label, CAST(count(*) AS BIGINT) AS n_clients,
    ((2 * sum(pct_hundredths) + count(*)) // (2 * count(*))) / 100.0 AS mean_error_pct
FROM b GROUP BY band
