SELECT client_id, n_txn, n_errors, ((2 * 10000 * n_errors + n_txn) // (2 * n_txn)) / 100.0 AS error_pct
FROM client_errors WHERE n_txn >= 100 AND n_errors * 100 > n_txn * 15
