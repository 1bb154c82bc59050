SELECT card_id, n_txn, n_errors, ((2 * 10000 * n_errors + n_txn) // (2 * n_txn)) / 100.0 AS error_pct
FROM card_errors WHERE n_txn >= 50 AND n_errors * 100 > n_txn * 20
