SELECT a.id, a.card_id, a.ts, CAST(count(*) AS BIGINT) AS n_24h, CAST(sum(b.amount_value) AS DECIMAL(18,2)) AS amount_24h
FROM valid_transactions a JOIN valid_transactions b
  ON a.card_id = b.card_id AND b.ts BETWEEN a.ts - INTERVAL 24 HOUR AND a.ts
WHERE a.ts IS NOT NULL
GROUP BY a.id, a.card_id, a.ts
