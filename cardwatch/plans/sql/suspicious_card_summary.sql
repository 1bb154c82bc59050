SELECT card_id, CAST(count(*) AS BIGINT) AS n_flagged_days, list_sort(list_distinct(list(reason))) AS reasons
FROM flagged GROUP BY card_id
