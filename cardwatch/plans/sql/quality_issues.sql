WITH flags AS (
    SELECT (amount_value IS NULL OR amount_value <= 0) AS invalid_amount, mcc IS NULL AS missing_mcc,
        (errors IS NOT NULL AND errors <> '') AS has_error
    FROM amounts
), counts AS (
    SELECT count(*) AS n, count_if(invalid_amount) AS a, count_if(missing_mcc) AS b, count_if(has_error) AS c FROM flags
)
SELECT issue, CAST(n_rows AS BIGINT) AS n_rows, ((2 * 10000 * n_rows + n) // (2 * NULLIF(n, 0))) / 100.0 AS pct
FROM (
    SELECT 'invalid_amount' AS issue, a AS n_rows, n FROM counts
    UNION ALL SELECT 'missing_mcc', b, n FROM counts
    UNION ALL SELECT 'has_error', c, n FROM counts
)
