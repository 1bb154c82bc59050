SELECT r.rule, CAST(coalesce(h.n_days, 0) AS BIGINT) AS n_days, CAST(coalesce(h.n_cards, 0) AS BIGINT) AS n_cards
FROM (VALUES ('high_count'), ('multi_city'), ('high_amount'), ('any')) r(rule)
LEFT JOIN (
    SELECT 'high_count' AS rule, count(*) AS n_days, count(DISTINCT card_id) AS n_cards FROM daily WHERE n_txn > 10
    UNION ALL SELECT 'multi_city', count(*), count(DISTINCT card_id) FROM daily WHERE n_cities > 3
    UNION ALL SELECT 'high_amount', count(*), count(DISTINCT card_id) FROM daily WHERE total_amount > 1000.00
    UNION ALL SELECT 'any', count(*), count(DISTINCT card_id) FROM flagged
) h ON r.rule = h.rule
