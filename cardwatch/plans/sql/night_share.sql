SELECT CAST(count_if(hour >= 0 AND hour < 6) AS BIGINT) AS n_night, CAST(count(*) AS BIGINT) AS n_valid,
    ((2 * 10000 * count_if(hour >= 0 AND hour < 6) + count(*)) // (2 * NULLIF(count(*), 0))) / 100.0 AS pct_night,
    CASE WHEN count(*) = 0 THEN NULL ELSE count_if(hour >= 0 AND hour < 6) * 100 > count(*) * 5 END AS alert
FROM valid_transactions
