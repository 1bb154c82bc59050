WITH r AS (
    SELECT client_id, n_txn, n_errors, ((2 * 10000 * n_errors + n_txn) // (2 * n_txn)) / 100.0 AS error_pct
    FROM client_errors WHERE n_txn >= 100
)
SELECT CAST(row_number() OVER (ORDER BY error_pct DESC, client_id NULLS LAST) AS INTEGER) AS rank, client_id, n_txn, n_errors, error_pct
FROM r ORDER BY error_pct DESC, client_id NULLS LAST LIMIT 10
