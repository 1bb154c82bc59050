WITH velocity AS (
    SELECT a.card_id, a.id, count(*) AS n
    FROM valid_transactions a JOIN valid_transactions b
      ON a.card_id = b.card_id AND b.ts BETWEEN a.ts - INTERVAL 24 HOUR AND a.ts
    WHERE a.ts IS NOT NULL
    GROUP BY a.card_id, a.id
),
base AS (
    SELECT card_id, count(*) AS n, count(DISTINCT merchant_city) AS n_cities, count_if(has_error) AS err,
        stddev_samp(CAST(amount_value AS DOUBLE)) AS stddev_amount,
        count_if(coalesce(hour >= 2 AND hour < 6, false)) AS night
    FROM valid_transactions GROUP BY card_id
),
days AS (SELECT DISTINCT card_id, txn_date FROM valid_transactions WHERE txn_date IS NOT NULL),
runs AS (
    SELECT card_id, txn_date - CAST(row_number() OVER (PARTITION BY card_id ORDER BY txn_date) AS INTEGER) AS grp FROM days
),
streaks AS (
    SELECT card_id, max(len) AS longest_streak FROM (SELECT card_id, grp, count(*) AS len FROM runs GROUP BY card_id, grp) GROUP BY card_id
),
merchants AS (SELECT merchant_id, count(*) AS m_txn, count_if(has_error) AS m_err FROM valid_transactions GROUP BY merchant_id),
scores AS (
    SELECT v.card_id, round(avg(100.0 * m.m_err / m.m_txn), 2) AS merchant_score
    FROM valid_transactions v JOIN merchants m ON v.merchant_id = m.merchant_id GROUP BY v.card_id
)
SELECT b.card_id,
    CAST((SELECT max(n) FROM velocity w WHERE w.card_id = b.card_id) AS BIGINT) AS max_24h_txn,
    CAST(b.n_cities AS BIGINT) AS n_cities,
    ((2 * 10000 * b.err + b.n) // (2 * b.n)) / 100.0 AS error_pct,
    b.stddev_amount,
    ((2 * 10000 * b.night + b.n) // (2 * b.n)) / 100.0 AS night_pct,
    CAST(s.longest_streak AS BIGINT) AS longest_streak,
    sc.merchant_score
FROM base b
LEFT JOIN streaks s ON s.card_id = b.card_id
LEFT JOIN scores sc ON sc.card_id = b.card_id
