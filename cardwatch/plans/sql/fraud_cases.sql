SELECT c.card_id, c.first_day, c.last_day, c.n_alert_days, c.detectors,
    CAST(sum(d.n_txn) AS BIGINT) AS n_txn, CAST(sum(d.total_amount) AS DECIMAL(18,2)) AS total_amount,
    any_value(k.client_id) AS client_id, coalesce(any_value(k.card_on_dark_web) = 'Yes', false) AS compromised
FROM (
    SELECT card_id, min(txn_date) AS first_day, max(txn_date) AS last_day,
        count(DISTINCT txn_date) AS n_alert_days, list_sort(list(DISTINCT detector)) AS detectors
    FROM (
        SELECT *, sum(CASE WHEN gap <= 7 THEN 0 ELSE 1 END) OVER (PARTITION BY card_id ORDER BY txn_date, detector ROWS UNBOUNDED PRECEDING) AS case_number
        FROM (
            SELECT *, txn_date - lag(txn_date) OVER (PARTITION BY card_id ORDER BY txn_date, detector) AS gap
            FROM (
                SELECT card_id, txn_date, 'high_count' AS detector FROM daily WHERE n_txn > 10
                UNION ALL SELECT card_id, txn_date, 'multi_city' FROM daily WHERE n_cities > 3
                UNION ALL SELECT card_id, txn_date, 'high_amount' FROM daily WHERE total_amount > 1000.00
                UNION ALL SELECT card_id, txn_date, 'risk_score' FROM scored WHERE risk_score >= 30
                UNION ALL SELECT DISTINCT card_id, txn_date, 'velocity' FROM (
                    SELECT a.id, a.card_id, a.txn_date
                    FROM valid_transactions a JOIN valid_transactions b
                      ON a.card_id = b.card_id AND b.ts BETWEEN a.ts - INTERVAL 24 HOUR AND a.ts
                    GROUP BY a.id, a.card_id, a.txn_date HAVING count(*) > 10
                )
                UNION ALL SELECT card_id, txn_date, 'unusual_spending' FROM (
                    SELECT a.card_id, a.txn_date
                    FROM daily a JOIN daily b ON a.card_id = b.card_id AND b.txn_date < a.txn_date
                    GROUP BY a.card_id, a.txn_date, a.total_amount
                    HAVING count(*) >= 10 AND a.total_amount * count(*) > 5 * sum(b.total_amount)
                )
            )
            WHERE txn_date IS NOT NULL
        )
    )
    GROUP BY card_id, case_number
) c
JOIN daily d ON d.card_id = c.card_id AND d.txn_date BETWEEN c.first_day AND c.last_day
LEFT JOIN cards_clean k ON k.card_id = c.card_id
GROUP BY c.card_id, c.first_day, c.last_day, c.n_alert_days, c.detectors
