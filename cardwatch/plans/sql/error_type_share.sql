WITH failed AS (
    SELECT list_distinct(list_filter(list_transform(string_split(errors, ','),
        lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')), lambda s: s <> '')) AS names
    FROM valid_transactions WHERE has_error
), total AS (SELECT count(*) AS n FROM failed),
per_name AS (SELECT unnest(names) AS error_type FROM failed)
SELECT error_type, CAST(count(*) AS BIGINT) AS n_txn,
    ((2 * 10000 * count(*) + max(t.n)) // (2 * max(t.n))) / 100.0 AS pct_of_failed
FROM per_name, total t GROUP BY error_type
