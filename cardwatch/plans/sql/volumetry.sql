SELECT n_transactions, n_distinct_ids, n_cards, n_users, n_merchants,
    ((2 * 100 * n_transactions + n_cards) // (2 * NULLIF(n_cards, 0))) / 100.0 AS txn_per_card,
    ((2 * 100 * n_transactions + n_users) // (2 * NULLIF(n_users, 0))) / 100.0 AS txn_per_user
FROM (
    SELECT
        (SELECT CAST(count(*) AS BIGINT) FROM transactions_data) AS n_transactions,
        (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM transactions_data) AS n_distinct_ids,
        (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM cards_data) AS n_cards,
        (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM users_data) AS n_users,
        (SELECT CAST(count(DISTINCT merchant_id) AS BIGINT) FROM transactions_data) AS n_merchants
)
