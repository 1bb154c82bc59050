SELECT merchant_id, count(*) AS n_cards, count_if(compromised) AS n_compromised,
    ((2 * count_if(compromised) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS compromised_pct,
    (count_if(compromised) / count(*)) / (
        SELECT count(DISTINCT c.card_id) FILTER (WHERE c.card_on_dark_web = 'Yes') / count(DISTINCT c.card_id)
        FROM valid_transactions v JOIN cards_clean c ON v.card_id = c.card_id
    ) AS lift
FROM (
    SELECT DISTINCT v.merchant_id, v.card_id, coalesce(c.card_on_dark_web = 'Yes', false) AS compromised
    FROM valid_transactions v JOIN cards_clean c ON v.card_id = c.card_id
)
GROUP BY merchant_id
HAVING count_if(compromised) >= 2
