WITH RECURSIVE meetings AS (
    SELECT a.card_id AS a, b.card_id AS b
    FROM valid_transactions a JOIN valid_transactions b
        ON a.merchant_id = b.merchant_id AND a.card_id <> b.card_id
        AND b.ts BETWEEN a.ts - INTERVAL 10 MINUTES AND a.ts + INTERVAL 10 MINUTES
    GROUP BY 1, 2
    HAVING count(DISTINCT a.merchant_id) >= 2
),
reached AS (
    SELECT a AS card_id, a AS other FROM meetings
    UNION
    SELECT r.card_id, m.b FROM reached r JOIN meetings m ON m.a = r.other
)
SELECT r.card_id, min(r.other) AS group_id, count(*) AS n_cards, any_value(l.n_links) AS n_links
FROM reached r JOIN (SELECT a, count(*) AS n_links FROM meetings GROUP BY a) l ON l.a = r.card_id
GROUP BY r.card_id
