SELECT CAST(count(*) AS BIGINT) AS n_valid,
    ((2 * CAST(sum(amount_value) * 100 AS BIGINT) + count(*)) // (2 * NULLIF(count(*), 0))) / 100.0 AS mean_amount,
    min(amount_value) AS min_amount, max(amount_value) AS max_amount
FROM valid_transactions
