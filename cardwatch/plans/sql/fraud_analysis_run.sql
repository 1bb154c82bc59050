SELECT
    (SELECT CAST(count(*) AS BIGINT) FROM transactions_data) AS n_raw,
    (SELECT CAST(count(*) AS BIGINT) FROM valid_transactions) AS n_valid,
    (SELECT CAST(count(*) AS BIGINT) FROM daily) AS n_card_days,
    (SELECT CAST(count(*) AS BIGINT) FROM flagged) AS n_flagged_days,
    (SELECT CAST(count(DISTINCT card_id) AS BIGINT) FROM flagged) AS n_flagged_cards,
    (SELECT CAST(count(DISTINCT v.card_id) AS BIGINT) FROM valid_transactions v JOIN cards_clean c ON v.card_id = c.card_id
      WHERE c.card_on_dark_web = 'Yes') AS n_compromised
