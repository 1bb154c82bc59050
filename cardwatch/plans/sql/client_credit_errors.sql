SELECT e.client_id, u.credit_score, e.n_txn, e.n_errors, ((2 * 10000 * e.n_errors + e.n_txn) // (2 * e.n_txn)) / 100.0 AS error_pct
FROM client_errors e JOIN users_clean u ON e.client_id = u.user_id
WHERE e.n_txn >= 50 AND u.credit_score IS NOT NULL
