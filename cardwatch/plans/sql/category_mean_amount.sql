WITH cats AS (
    SELECT merchant_category, CAST(count(*) AS BIGINT) AS n_txn,
        ((2 * CAST(sum(amount_value) * 100 AS BIGINT) + count(*)) // (2 * count(*))) / 100.0 AS mean_amount
    FROM enriched GROUP BY merchant_category HAVING count(*) > 100
)
SELECT CAST(row_number() OVER (ORDER BY mean_amount DESC, merchant_category) AS INTEGER) AS rank, merchant_category, n_txn, mean_amount
FROM cats ORDER BY mean_amount DESC, merchant_category LIMIT 10
