SELECT card_type, card_brand, CAST(count(*) AS BIGINT) AS n_txn,
    ((2 * CAST(sum(amount_value) * 100 AS BIGINT) + count(*)) // (2 * count(*))) / 100.0 AS mean_amount
FROM enriched GROUP BY card_type, card_brand
