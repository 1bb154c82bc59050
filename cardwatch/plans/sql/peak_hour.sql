SELECT hour, CAST(count(*) AS BIGINT) AS n_txn FROM valid_transactions WHERE hour IS NOT NULL
GROUP BY hour ORDER BY n_txn DESC, hour LIMIT 1
