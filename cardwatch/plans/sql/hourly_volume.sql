SELECT hour, CAST(count(*) AS BIGINT) AS n_txn FROM valid_transactions GROUP BY hour
