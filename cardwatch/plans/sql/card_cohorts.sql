SELECT l.card_id, CASE WHEN l.card_id IN (SELECT card_id FROM flagged) THEN 'Suspect' ELSE 'Normal' END AS cohort
FROM card_lifetime l
