WITH copies AS (SELECT id, count(*) AS n FROM transactions_data GROUP BY id HAVING count(*) > 1),
versions AS (SELECT id, count(*) AS v FROM (SELECT DISTINCT * FROM transactions_data) GROUP BY id)
SELECT c.id, CAST(c.n AS BIGINT) AS n_copies, v.v = 1 AS identical
FROM copies c JOIN versions v ON c.id = v.id
