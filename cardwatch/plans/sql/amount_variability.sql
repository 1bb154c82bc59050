SELECT card_id, CAST(count(*) AS BIGINT) AS n_txn,
    ((2 * CAST(sum(amount_value) * 100 AS BIGINT) + count(*)) // (2 * count(*))) / 100.0 AS mean_amount,
    stddev_samp(CAST(amount_value AS DOUBLE)) AS stddev_amount
FROM valid_transactions GROUP BY card_id
