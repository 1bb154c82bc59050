WITH cols AS (
    SELECT column_name, CAST(ordinal_position AS INTEGER) AS position, data_type
    FROM information_schema.columns WHERE table_name = 'transactions_data'
),
vals AS (
    -- NULLs are carried as a marker text, since UNPIVOT drops NULL values.
    SELECT column_name, CASE WHEN v = chr(0) || 'null' THEN NULL ELSE v END AS v
    FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0) || 'null') FROM transactions_data) ON COLUMNS(*) INTO NAME column_name VALUE v)
),
total AS (SELECT count(*) AS n FROM transactions_data),
missing AS (
    SELECT c.column_name, c.position,
        CAST(count_if(vals.column_name IS NOT NULL AND (v IS NULL OR (c.data_type = 'VARCHAR' AND v = ''))) AS BIGINT) AS n_missing
    FROM cols c LEFT JOIN vals ON vals.column_name = c.column_name
    GROUP BY c.column_name, c.position
)
SELECT m.column_name, m.position, m.n_missing,
    ((2 * 10000 * m.n_missing + t.n) // (2 * NULLIF(t.n, 0))) / 100.0 AS pct_missing
FROM missing m, total t
