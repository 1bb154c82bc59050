WITH ids AS (SELECT DISTINCT id, card_id, mcc FROM transactions_data),
cids AS (SELECT DISTINCT id, client_id FROM cards_data)
SELECT 'transaction_card' AS check_name,
    CAST(count(DISTINCT id) FILTER (WHERE card_id NOT IN (SELECT id FROM cards_data)) AS BIGINT) AS n_orphans,
    CAST(count(DISTINCT id) AS BIGINT) AS n_checked
FROM ids
UNION ALL SELECT 'card_client',
    CAST(count(DISTINCT id) FILTER (WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM users_data)) AS BIGINT),
    CAST(count(DISTINCT id) AS BIGINT) FROM cids
UNION ALL SELECT 'card_client_null', CAST(count(DISTINCT id) FILTER (WHERE client_id IS NULL) AS BIGINT),
    CAST(count(DISTINCT id) AS BIGINT) FROM cids
UNION ALL SELECT 'transaction_mcc',
    CAST(count(DISTINCT id) FILTER (WHERE mcc IS NOT NULL AND mcc NOT IN (SELECT mcc_code FROM mcc_dict)) AS BIGINT),
    CAST(count(DISTINCT id) AS BIGINT) FROM ids
