WITH cols AS (
    SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
        CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
            WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
    WHERE table_name IN ('transactions_data', 'cards_data', 'users_data')
),
vals AS (
    SELECT 'transactions_data' AS table_name, column_name, v
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM transactions_data) ON COLUMNS(*) INTO NAME column_name VALUE v)
    UNION ALL SELECT 'cards_data', column_name, v
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM cards_data) ON COLUMNS(*) INTO NAME column_name VALUE v)
    UNION ALL SELECT 'users_data', column_name, v
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM users_data) ON COLUMNS(*) INTO NAME column_name VALUE v)
)
SELECT c.table_name, c.column_name, c.position, c.data_type,
    CASE WHEN c.data_type = 'string' THEN CAST(count_if(regexp_full_match(
        regexp_replace(v, '^\s+|\s+$', '', 'g'), '-?\$-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?')) AS BIGINT) END AS n_money_text,
    CASE WHEN c.data_type = 'double' THEN CAST(count_if(isfinite(TRY_CAST(v AS DOUBLE))
        AND TRY_CAST(v AS DOUBLE) = floor(TRY_CAST(v AS DOUBLE))) AS BIGINT) END AS n_whole_float
FROM cols c LEFT JOIN vals ON vals.table_name = c.table_name AND vals.column_name = c.column_name
GROUP BY c.table_name, c.column_name, c.position, c.data_type
