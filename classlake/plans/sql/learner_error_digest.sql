WITH log AS (SELECT DISTINCT * FROM statement_log WHERE sqlstate IS NOT NULL AND sqlstate <> '00000'),
c AS (SELECT learner_id, sqlstate, count(*) AS n FROM log GROUP BY 1, 2)
SELECT learner_id, string_agg(sqlstate || '×' || n, ', ' ORDER BY n DESC, sqlstate) AS digest, sum(n)::BIGINT AS total
FROM c GROUP BY 1
