SELECT detector, count_if(marked) AS n_txn, count_if(marked AND fraud) AS n_fraud,
    CASE WHEN count_if(marked) > 0 THEN ((2 * count_if(marked AND fraud) * 10000 + count_if(marked)) // (2 * count_if(marked))) / 100.0 END AS precision_pct,
    CASE WHEN count_if(fraud) > 0 THEN ((2 * count_if(marked AND fraud) * 10000 + count_if(fraud)) // (2 * count_if(fraud))) / 100.0 END AS recall_pct
FROM (
    SELECT l.is_fraud = 'Yes' AS fraud,
        unnest(['high_count', 'multi_city', 'high_amount', 'any', 'risk_score', 'velocity', 'all']) AS detector,
        unnest([s.n_txn > 10, s.n_cities > 3, s.total_amount > 1000, s.n_txn > 10 OR s.n_cities > 3 OR s.total_amount > 1000, s.risk_score >= 30,
            (SELECT count(*) FROM valid_transactions b WHERE b.card_id = v.card_id AND b.ts BETWEEN v.ts - INTERVAL 24 HOUR AND v.ts) > 10, true]) AS marked
    FROM valid_transactions v
    JOIN fraud_labels l ON l.transaction_id = v.id
    JOIN scored s ON s.card_id = v.card_id AND s.txn_date IS NOT DISTINCT FROM v.txn_date
)
GROUP BY detector
