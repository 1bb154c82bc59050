SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, card_id, txn_date NULLS LAST) AS INTEGER) AS rank,
    card_id, txn_date, n_txn, total_amount, n_cities, n_errors, n_night, risk_score
FROM scored WHERE risk_score >= 30
ORDER BY risk_score DESC, card_id, txn_date NULLS LAST
LIMIT 20
