SELECT band, ['(0,10)', '[10,50]', '(50,200]', '(200,inf)'][band] AS label, CAST(count(*) AS BIGINT) AS n_txn
FROM (SELECT CASE WHEN amount_value < 10 THEN 1 WHEN amount_value <= 50 THEN 2 WHEN amount_value <= 200 THEN 3 ELSE 4 END AS band
      FROM valid_transactions)
GROUP BY band
