WITH names AS (
    SELECT card_id, id, unnest(list_distinct(list_filter(list_transform(string_split(errors, ','), lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')), lambda s: s <> ''))) AS error_type
    FROM valid_transactions WHERE has_error
)
SELECT card_id, error_type, CAST(count(*) AS BIGINT) AS n_txn FROM names GROUP BY card_id, error_type HAVING count(*) >= 2
