WITH r AS (
    SELECT card_id, n_txn, n_errors, ((2 * 10000 * n_errors + n_txn) // (2 * n_txn)) / 100.0 AS error_pct
    FROM card_errors WHERE n_txn >= 50
)
SELECT CAST(row_number() OVER (ORDER BY error_pct DESC, card_id) AS INTEGER) AS rank, card_id, n_txn, n_errors, error_pct
FROM r ORDER BY error_pct DESC, card_id LIMIT 10
