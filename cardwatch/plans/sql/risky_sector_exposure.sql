SELECT card_id, CAST(count(*) AS BIGINT) AS n_txn, CAST(sum(amount_value) AS DECIMAL(18,2)) AS total_amount,
    CAST(count_if(mcc IN (5735, 5946, 5543)) AS BIGINT) AS n_risky,
    CAST(coalesce(sum(amount_value) FILTER (WHERE mcc IN (5735, 5946, 5543)), 0) AS DECIMAL(18,2)) AS risky_amount,
    ((2 * 10000 * count_if(mcc IN (5735, 5946, 5543)) + count(*)) // (2 * count(*))) / 100.0 AS risky_pct
FROM valid_transactions GROUP BY card_id HAVING count_if(mcc IN (5735, 5946, 5543)) >= 1
