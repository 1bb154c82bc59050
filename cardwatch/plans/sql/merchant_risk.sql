WITH t AS (
    SELECT v.merchant_id, v.has_error,
        EXISTS (SELECT 1 FROM flagged f WHERE f.card_id = v.card_id AND f.txn_date IS NOT DISTINCT FROM v.txn_date) AS on_flagged
    FROM valid_transactions v
)
SELECT merchant_id, CAST(count(*) AS BIGINT) AS n_txn, CAST(count_if(has_error) AS BIGINT) AS n_errors,
    ((2 * 10000 * count_if(has_error) + count(*)) // (2 * count(*))) / 100.0 AS error_pct,
    CAST(count_if(on_flagged) AS BIGINT) AS n_on_flagged,
    ((2 * 10000 * count_if(on_flagged) + count(*)) // (2 * count(*))) / 100.0 AS flagged_pct
FROM t GROUP BY merchant_id
