SELECT a.id, a.card_id, a.ts,
    count(b.id) AS n_before,
    count(b.id) FILTER (WHERE b.ts >= a.ts - INTERVAL 24 HOUR) AS n_before_24h,
    CAST(coalesce(sum(b.amount_value) FILTER (WHERE b.ts >= a.ts - INTERVAL 24 HOUR), 0) AS DECIMAL(18,2)) AS amount_before_24h,
    count(b.id) FILTER (WHERE b.has_error AND b.ts >= a.ts - INTERVAL 24 HOUR) AS n_errors_before_24h,
    count(DISTINCT b.merchant_city) FILTER (WHERE b.ts >= a.ts - INTERVAL 24 HOUR) AS n_cities_before_24h,
    date_diff('second', max(b.ts), a.ts) AS seconds_since_last,
    CAST(sum(b.amount_value) AS DOUBLE) / nullif(count(b.id), 0) AS mean_amount_before,
    NOT coalesce(bool_or(b.merchant_id = a.merchant_id), false) AS new_merchant,
    CASE WHEN a.merchant_city IS NOT NULL THEN NOT coalesce(bool_or(b.merchant_city = a.merchant_city), false) END AS new_city
FROM valid_transactions a LEFT JOIN valid_transactions b ON a.card_id = b.card_id AND b.ts < a.ts
WHERE a.ts IS NOT NULL
GROUP BY a.id, a.card_id, a.ts, a.merchant_id, a.merchant_city
