WITH log AS (SELECT DISTINCT * FROM statement_log),
per AS (SELECT learner_id, count(*)::BIGINT AS statements FROM log GROUP BY 1)
SELECT learner_id, statements,
  CASE WHEN count(*) OVER () = 1 THEN 0.0 ELSE percent_rank() OVER (ORDER BY statements) END AS pct_rank,
  cume_dist() OVER (ORDER BY statements) AS cume,
  CAST(ntile(10) OVER (ORDER BY statements, learner_id) AS INTEGER) AS decile
FROM per
