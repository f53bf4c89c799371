WITH s AS (SELECT DISTINCT log_seq, session_id, started_at, command, coalesce(sqlstate <> '00000', false) AS f FROM statement_log WHERE session_id IS NOT NULL),
n AS (SELECT *, row_number() OVER o AS r, coalesce(sum((coalesce(command, '') IN ('COMMIT', 'ROLLBACK'))::INT) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS part
      FROM s WINDOW o AS (PARTITION BY session_id ORDER BY started_at, log_seq)),
b AS (SELECT session_id, part, min(r) AS r, arg_min(log_seq, r) AS begin_seq FROM n WHERE command = 'BEGIN' AND NOT f GROUP BY ALL),
e AS (SELECT * FROM n WHERE command IN ('COMMIT', 'ROLLBACK')),
i AS (SELECT b.begin_seq, count(*) AS statements, count(*) FILTER (n.f) AS failed FROM b JOIN n ON n.session_id = b.session_id AND n.part = b.part AND n.r > b.r
      WHERE coalesce(n.command, '') NOT IN ('COMMIT', 'ROLLBACK') GROUP BY ALL)
SELECT b.session_id, b.begin_seq, e.started_at AS ended_at, coalesce(i.statements, 0) AS statements, coalesce(i.failed, 0) AS failed,
       CASE WHEN e.r IS NULL THEN 'open' WHEN e.command = 'COMMIT' AND NOT e.f AND coalesce(i.failed, 0) = 0 THEN 'committed' ELSE 'rolled back' END AS outcome
FROM b LEFT JOIN e ON e.session_id = b.session_id AND e.part = b.part LEFT JOIN i USING (begin_seq)
