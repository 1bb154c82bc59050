WITH base AS (
    SELECT v.id, c.client_id, v.card_id, v.ts, v.mcc
    FROM valid_transactions v JOIN cards_clean c ON v.card_id = c.card_id
    WHERE v.ts IS NOT NULL AND v.mcc IS NOT NULL AND c.client_id IS NOT NULL
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY ts, id) - 1 AS n_prior,
        row_number() OVER (PARTITION BY client_id, mcc ORDER BY ts, id) AS nth_in_code
    FROM base
)
SELECT id, client_id, card_id, ts, mcc, CAST(n_prior AS BIGINT) AS n_prior FROM ordered WHERE nth_in_code = 1 AND n_prior >= 10
