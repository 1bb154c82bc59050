WITH large AS (
    SELECT card_id, ts, amount_value,
        CASE WHEN ts <= lag(ts) OVER (PARTITION BY card_id ORDER BY ts) + INTERVAL 24 HOURS THEN 0 ELSE 1 END AS begins
    FROM valid_transactions WHERE ts IS NOT NULL AND amount_value > 200
),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY card_id ORDER BY ts, begins DESC ROWS UNBOUNDED PRECEDING) AS spree FROM large
),
sprees AS (
    SELECT card_id, min(ts) AS spree_start, max(ts) AS spree_end, count(*) AS n_large, sum(amount_value) AS large_amount
    FROM numbered GROUP BY card_id, spree
)
SELECT s.*, count(*) AS n_tests, min(v.ts) AS first_test_ts
FROM sprees s JOIN valid_transactions v
    ON v.card_id = s.card_id AND v.amount_value < 10 AND v.ts < s.spree_start AND v.ts >= s.spree_start - INTERVAL 24 HOURS
GROUP BY ALL
HAVING count(*) >= 2
