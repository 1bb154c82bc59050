SELECT CAST(row_number() OVER (ORDER BY n_txn DESC, card_id, txn_date NULLS LAST) AS INTEGER) AS rank,
    card_id, txn_date, n_txn, total_amount, n_cities, reason
FROM flagged
ORDER BY n_txn DESC, card_id, txn_date NULLS LAST
LIMIT 20
