SELECT CAST(quantile_disc(amount_value, 0.5) AS DECIMAL(18,2)) AS median_amount FROM valid_transactions
