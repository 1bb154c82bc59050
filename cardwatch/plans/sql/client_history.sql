SELECT u.user_id AS client_id,
    (SELECT count(*) FROM cards_clean c WHERE c.client_id = u.user_id) AS n_cards,
    (SELECT count(*) FROM cards_clean c WHERE c.client_id = u.user_id AND c.card_on_dark_web = 'Yes') AS n_dark_web,
    coalesce(s.n_txn, 0) AS n_txn,
    CAST(coalesce(s.total_amount, 0) AS DECIMAL(18,2)) AS total_amount,
    coalesce(s.n_errors, 0) AS n_errors,
    coalesce(s.n_categories, 0) AS n_categories,
    s.first_ts, s.last_ts,
    coalesce(r.n_refunds, 0) AS n_refunds,
    CAST(coalesce(r.refund_amount, 0) AS DECIMAL(18,2)) AS refund_amount,
    coalesce(f.n_flagged_days, 0) AS n_flagged_days
FROM users_clean u
LEFT JOIN (
    SELECT c.client_id, count(*) AS n_txn, sum(v.amount_value) AS total_amount, count_if(v.has_error) AS n_errors,
        count(DISTINCT v.mcc) AS n_categories, min(v.ts) AS first_ts, max(v.ts) AS last_ts
    FROM valid_transactions v JOIN cards_clean c ON v.card_id = c.card_id GROUP BY c.client_id
) s ON s.client_id = u.user_id
LEFT JOIN (
    SELECT c.client_id, count(*) AS n_refunds, sum(a.amount_value) AS refund_amount
    FROM (SELECT DISTINCT id, card_id, amount_value FROM amounts WHERE amount_value < 0) a JOIN cards_clean c ON a.card_id = c.card_id
    GROUP BY c.client_id
) r ON r.client_id = u.user_id
LEFT JOIN (
    SELECT c.client_id, count(*) AS n_flagged_days FROM flagged f JOIN cards_clean c ON f.card_id = c.card_id GROUP BY c.client_id
) f ON f.client_id = u.user_id
