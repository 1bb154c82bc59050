SELECT CAST(count(DISTINCT v.card_id) AS BIGINT) AS n_cards
FROM valid_transactions v JOIN cards_clean c ON v.card_id = c.card_id WHERE c.card_on_dark_web = 'Yes'
