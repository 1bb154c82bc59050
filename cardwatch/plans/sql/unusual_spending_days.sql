SELECT card_id, txn_date, total_amount, n_earlier_days,
    ((2 * CAST(spent * 100 AS BIGINT) + n_earlier_days) // (2 * n_earlier_days)) / 100.0 AS usual_amount
FROM (
    SELECT a.card_id, a.txn_date, a.total_amount, count(*) AS n_earlier_days, sum(b.total_amount) AS spent
    FROM daily a JOIN daily b ON a.card_id = b.card_id AND b.txn_date < a.txn_date
    GROUP BY a.card_id, a.txn_date, a.total_amount
)
WHERE n_earlier_days >= 10 AND total_amount * n_earlier_days > 5 * spent
