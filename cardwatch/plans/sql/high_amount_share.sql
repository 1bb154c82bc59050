SELECT CAST(count_if(amount_value > 200) AS BIGINT) AS n_high, CAST(count(*) AS BIGINT) AS n_valid,
    ((2 * 10000 * count_if(amount_value > 200) + count(*)) // (2 * NULLIF(count(*), 0))) / 100.0 AS pct_high,
    CASE WHEN count(*) = 0 THEN NULL WHEN count_if(amount_value > 200) * 100 < count(*) * 10 THEN 'rare' ELSE 'frequent' END AS verdict
FROM valid_transactions
