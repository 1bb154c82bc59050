WITH days AS (SELECT DISTINCT card_id, txn_date FROM valid_transactions WHERE txn_date IS NOT NULL),
runs AS (
    SELECT card_id, txn_date - CAST(row_number() OVER (PARTITION BY card_id ORDER BY txn_date) AS INTEGER) AS grp, txn_date FROM days
),
islands AS (
    SELECT card_id, grp, count(*) AS len, min(txn_date) AS s, max(txn_date) AS e FROM runs GROUP BY card_id, grp
)
SELECT card_id, CAST(sum(len) OVER (PARTITION BY card_id) AS BIGINT) AS n_active_days, CAST(len AS BIGINT) AS longest_streak,
    s AS streak_start, e AS streak_end
FROM islands
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY len DESC, s) = 1
