WITH d AS (SELECT DISTINCT learner_id, started_at::DATE AS day FROM statement_log),
r AS (SELECT learner_id, min(day) AS a, max(day) AS z, count(*) AS n
      FROM (SELECT *, day - row_number() OVER (PARTITION BY learner_id ORDER BY day)::INT AS island FROM d) GROUP BY learner_id, island)
SELECT learner_id, sum(n)::INT AS active_days, max(n)::INT AS longest_run, arg_max(a, (n, -epoch_ms(a))) AS run_start, max(z) AS last_day
FROM r GROUP BY learner_id
