WITH a AS (
    SELECT v.card_id, c.card_on_dark_web, CAST(count(*) AS BIGINT) AS n_txn, CAST(sum(v.amount_value) AS DECIMAL(18,2)) AS total_amount
    FROM valid_transactions v JOIN cards_clean c ON v.card_id = c.card_id WHERE c.card_on_dark_web = 'Yes'
    GROUP BY v.card_id, c.card_on_dark_web
)
SELECT CAST(row_number() OVER (ORDER BY n_txn DESC, card_id) AS INTEGER) AS rank, card_id, card_on_dark_web, n_txn, total_amount
FROM a ORDER BY n_txn DESC, card_id LIMIT 10
