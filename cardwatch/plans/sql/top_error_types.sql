SELECT CAST(row_number() OVER (ORDER BY n_txn DESC, errors) AS INTEGER) AS rank, errors, n_txn
FROM (SELECT errors, CAST(count(*) AS BIGINT) AS n_txn FROM valid_transactions WHERE has_error GROUP BY errors)
ORDER BY n_txn DESC, errors LIMIT 10
