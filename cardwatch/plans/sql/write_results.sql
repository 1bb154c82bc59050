SELECT 'suspicious_cards' AS dataset, CAST(count(*) AS BIGINT) AS n_rows FROM flagged
UNION ALL SELECT 'risk_scores', CAST(count(*) AS BIGINT) FROM scored
UNION ALL SELECT 'indicators_global', CAST(count(*) AS BIGINT) FROM card_lifetime
UNION ALL SELECT 'transactions_enriched', CAST(count(*) AS BIGINT) FROM enriched
