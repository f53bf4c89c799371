WITH l AS (SELECT session_id, max(started_at) AS last FROM statement_log GROUP BY ALL),
s AS (SELECT connected_at AS a, coalesce(disconnected_at, last) AS b FROM db_sessions LEFT JOIN l USING (session_id)),
d AS (SELECT DISTINCT a::DATE AS day FROM s),
m AS (SELECT day, day::TIMESTAMP AS t FROM d UNION SELECT a::DATE, a FROM s),
n AS (SELECT day, t, count(s.a) AS n FROM m LEFT JOIN s ON s.a <= m.t AND m.t < s.b GROUP BY ALL)
SELECT day, max(n) AS peak, arg_max(t, (n, -epoch_us(t))) AS peak_at FROM n GROUP BY day
