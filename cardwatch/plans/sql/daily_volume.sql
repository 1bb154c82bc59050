SELECT txn_date, CAST(count(*) AS BIGINT) AS n_txn, CAST(sum(amount_value) AS DECIMAL(18,2)) AS total_amount,
    CAST(count(DISTINCT card_id) AS BIGINT) AS n_cards, CAST(count_if(has_error) AS BIGINT) AS n_errors
FROM valid_transactions GROUP BY txn_date
