-- Base relations shared by the reference queries (DuckDB dialect).
parsed AS (
    SELECT t.*,
        regexp_replace(regexp_replace(CAST(amount AS VARCHAR), '^\s+|\s+$', '', 'g'), '[$,]', '', 'g') AS amount_text,
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN TRY_CAST(date AS TIMESTAMP) END AS ts
    FROM transactions_data t
),
amounts AS (
    SELECT *,
        CASE WHEN lower(amount_text) LIKE '%nan%' OR lower(amount_text) LIKE '%inf%' THEN NULL
             ELSE TRY_CAST(amount_text AS DECIMAL(18,2)) END AS amount_value
    FROM parsed
),
valid_transactions AS (
    SELECT id, card_id, merchant_id, merchant_city, zip, mcc, errors, amount_value, ts,
        CAST(ts AS DATE) AS txn_date,
        CAST(hour(ts) AS INTEGER) AS hour,
        dayname(ts) AS weekday,
        CAST(month(ts) AS INTEGER) AS month,
        CAST(day(ts) AS INTEGER) AS day_of_month,
        (errors IS NOT NULL AND errors <> '') AS has_error
    FROM amounts
    WHERE amount_value > 0
    QUALIFY row_number() OVER (PARTITION BY id) = 1
),
cards_clean AS (
    SELECT id AS card_id, client_id, card_brand, card_type, card_on_dark_web,
        TRY_CAST(regexp_replace(regexp_replace(credit_limit, '^\s+|\s+$', '', 'g'), '[$,]', '', 'g') AS DECIMAL(18,2)) AS credit_limit,
        has_chip, year_pin_last_changed
    FROM cards_data
    QUALIFY row_number() OVER (PARTITION BY id) = 1
),
users_clean AS (
    SELECT id AS user_id, current_age, gender, credit_score,
        TRY_CAST(regexp_replace(regexp_replace(yearly_income, '^\s+|\s+$', '', 'g'), '[$,]', '', 'g') AS DECIMAL(18,2)) AS yearly_income,
        num_credit_cards
    FROM users_data
),
mcc_dict AS (
    SELECT CAST(trim(mcc_code) AS INTEGER) AS mcc_code, merchant_category
    FROM mcc_codes
    WHERE regexp_full_match(trim(mcc_code), '[0-9]+')
),
enriched AS (
    SELECT v.*, coalesce(m.merchant_category, 'Unknown') AS merchant_category,
        c.client_id, c.card_brand, c.card_type, c.card_on_dark_web, c.credit_limit, c.has_chip, c.year_pin_last_changed,
        u.current_age, u.gender, u.credit_score, u.yearly_income, u.num_credit_cards
    FROM valid_transactions v
    LEFT JOIN mcc_dict m ON v.mcc = m.mcc_code
    LEFT JOIN cards_clean c ON v.card_id = c.card_id
    LEFT JOIN users_clean u ON c.client_id = u.user_id
),
daily_counts AS (
    SELECT card_id, txn_date,
        CAST(count(*) AS BIGINT) AS n_txn,
        CAST(sum(amount_value) AS DECIMAL(18,2)) AS total_amount,
        CAST(count(DISTINCT merchant_city) AS BIGINT) AS n_cities,
        CAST(count_if(has_error) AS BIGINT) AS n_errors,
        CAST(count_if(coalesce(hour >= 0 AND hour < 6, false)) AS BIGINT) AS n_night
    FROM valid_transactions
    GROUP BY card_id, txn_date
),
daily AS (
    SELECT card_id, txn_date, n_txn, total_amount, n_cities, n_errors,
        ((2 * n_errors * 10000 + n_txn) // (2 * n_txn)) / 100.0 AS error_pct,
        n_night
    FROM daily_counts
),
flagged AS (
    SELECT *,
        concat_ws(', ',
            CASE WHEN n_txn > 10 THEN 'high_count (' || n_txn || ')' END,
            CASE WHEN n_cities > 3 THEN 'multi_city (' || n_cities || ')' END,
            CASE WHEN total_amount > 1000.00 THEN 'high_amount (' || CAST(total_amount AS VARCHAR) || ')' END
        ) AS reason
    FROM daily
    WHERE n_txn > 10 OR n_cities > 3 OR total_amount > 1000.00
),
scored AS (
    SELECT *,
        CAST(2 * n_txn + 5 * n_cities + 10 * n_errors + 3 * n_night
             + CASE WHEN total_amount > 1000.00 THEN 15 ELSE 0 END AS BIGINT) AS risk_score
    FROM daily
),
card_lifetime AS (
    SELECT card_id,
        CAST(count(*) AS BIGINT) AS n_txn,
        CAST(sum(amount_value) AS DECIMAL(18,2)) AS total_amount,
        CAST(count(DISTINCT merchant_city) AS BIGINT) AS n_cities,
        CAST(count(DISTINCT txn_date) AS BIGINT) AS n_active_days
    FROM valid_transactions
    GROUP BY card_id
),
card_errors AS (
    SELECT card_id, CAST(count(*) AS BIGINT) AS n_txn, CAST(count_if(has_error) AS BIGINT) AS n_errors
    FROM valid_transactions GROUP BY card_id
),
client_errors AS (
    SELECT c.client_id, CAST(count(*) AS BIGINT) AS n_txn, CAST(count_if(v.has_error) AS BIGINT) AS n_errors
    FROM valid_transactions v LEFT JOIN cards_clean c ON v.card_id = c.card_id
    GROUP BY c.client_id
)
