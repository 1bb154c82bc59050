WITH days AS (
    SELECT txn_date < DATE '2023-10-01' AS before, txn_date, unnest([
        {'measure': 'n_txn', 'value': CAST(n_txn AS DECIMAL(18,2))},
        {'measure': 'n_cities', 'value': CAST(n_cities AS DECIMAL(18,2))},
        {'measure': 'total_amount', 'value': CAST(total_amount AS DECIMAL(18,2))},
        {'measure': 'risk_score', 'value': CAST(risk_score AS DECIMAL(18,2))}], recursive := true)
    FROM scored WHERE txn_date IS NOT NULL
),
periods AS (
    SELECT count(DISTINCT txn_date) FILTER (before) AS n, count(DISTINCT txn_date) FILTER (NOT before) AS n_later FROM days
),
steps AS (
    SELECT measure, value, count(*) AS n,
        coalesce(sum(count(*)) OVER (PARTITION BY measure ORDER BY value DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
    FROM days WHERE before GROUP BY measure, value
),
limits AS (
    SELECT m.measure, min(s.value) AS alert_limit
    FROM (VALUES ('n_txn'), ('n_cities'), ('total_amount'), ('risk_score')) m(measure)
    LEFT JOIN (SELECT * FROM steps, periods WHERE above <= 5 * periods.n) s ON s.measure = m.measure
    GROUP BY m.measure
)
SELECT l.measure, l.alert_limit,
    CASE WHEN l.alert_limit IS NOT NULL AND any_value(p.n) > 0
         THEN ((2 * 100 * count(*) FILTER (d.before AND d.value > l.alert_limit) + any_value(p.n)) // (2 * any_value(p.n))) / 100.0 END AS alerts_per_day,
    CASE WHEN l.alert_limit IS NOT NULL AND any_value(p.n_later) > 0
         THEN ((2 * 100 * count(*) FILTER (NOT d.before AND d.value > l.alert_limit) + any_value(p.n_later)) // (2 * any_value(p.n_later))) / 100.0 END AS later_alerts_per_day
FROM limits l LEFT JOIN days d ON d.measure = l.measure CROSS JOIN periods p
GROUP BY l.measure, l.alert_limit
