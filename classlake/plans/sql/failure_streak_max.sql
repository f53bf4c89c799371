WITH log AS (SELECT DISTINCT * FROM statement_log), o AS (
  SELECT learner_id, started_at, log_seq, (sqlstate IS NOT NULL AND sqlstate <> '00000') AS f,
         sum(CASE WHEN (sqlstate IS NOT NULL AND sqlstate <> '00000') THEN 0 ELSE 1 END) OVER (PARTITION BY learner_id ORDER BY started_at, log_seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM log),
runs AS (SELECT learner_id, g, count(*) AS len, min(started_at) AS st FROM o WHERE f GROUP BY 1, 2),
best AS (SELECT learner_id, arg_min(st, (-len, st)) AS streak_start, max(len) AS longest FROM runs GROUP BY 1)
SELECT l.learner_id, CAST(coalesce(longest, 0) AS INTEGER) AS longest_streak, streak_start
FROM (SELECT DISTINCT learner_id FROM log) l LEFT JOIN best USING (learner_id)
