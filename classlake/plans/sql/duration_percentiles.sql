WITH log AS (SELECT DISTINCT * FROM statement_log),
d AS (SELECT command, duration_ms AS v,
             row_number() OVER (PARTITION BY command ORDER BY duration_ms) AS rn,
             count(*) OVER (PARTITION BY command) AS n
      FROM log WHERE duration_ms IS NOT NULL),
disc AS (SELECT command, min(v) AS p99_disc FROM d WHERE rn >= ceil(0.99 * n) GROUP BY command),
cont AS (SELECT command, quantile_cont(duration_ms, 0.5) AS p50, quantile_cont(duration_ms, 0.95) AS p95
         FROM log GROUP BY command),
m AS (SELECT command, rows_out, count(*) AS k FROM log WHERE rows_out IS NOT NULL GROUP BY 1, 2),
mode_ AS (SELECT command, arg_min(rows_out, (-k, rows_out)) AS mode_rows FROM m GROUP BY command)
SELECT c.command, c.p50, c.p95, disc.p99_disc, mode_.mode_rows::BIGINT AS mode_rows
FROM cont c LEFT JOIN disc ON c.command IS NOT DISTINCT FROM disc.command
LEFT JOIN mode_ ON c.command IS NOT DISTINCT FROM mode_.command
