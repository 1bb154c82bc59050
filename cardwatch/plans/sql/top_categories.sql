SELECT CAST(row_number() OVER (ORDER BY n_txn DESC, merchant_category) AS INTEGER) AS rank, merchant_category, n_txn
FROM (SELECT merchant_category, CAST(count(*) AS BIGINT) AS n_txn FROM enriched GROUP BY merchant_category)
ORDER BY n_txn DESC, merchant_category LIMIT 10
