WITH log AS (SELECT DISTINCT * FROM statement_log), s AS (SELECT command, rows_out::DOUBLE AS x, duration_ms AS y FROM log
                  WHERE command IS NOT NULL AND duration_ms IS NOT NULL AND rows_out IS NOT NULL),
a AS (SELECT command, count(*)::BIGINT AS n, stddev_samp(y) AS sd_samp, var_pop(y) AS var_pop,
             var_pop(x) AS vx, covar_pop(x, y) AS cxy, avg(x) AS mx, avg(y) AS my FROM s GROUP BY command)
SELECT command, n, sd_samp, var_pop,
       CASE WHEN vx > 0 AND var_pop > 0 THEN cxy / sqrt(vx * var_pop) END AS corr,
       CASE WHEN vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN vx > 0 THEN my - (cxy / vx) * mx END AS intercept
FROM a
