WITH log AS (SELECT DISTINCT * FROM statement_log),
lookup(class_code, class_name) AS (VALUES ('00', 'successful completion'), ('22', 'data exception'),
  ('23', 'integrity constraint violation'), ('25', 'invalid transaction state'),
  ('42', 'syntax error or access rule violation'), ('57', 'operator intervention'))
SELECT c.class_code, lookup.class_name, c.statements FROM
  (SELECT coalesce(substr(sqlstate, 1, 2), '00') AS class_code, count(*)::BIGINT AS statements FROM log GROUP BY 1) c
LEFT JOIN lookup USING (class_code)
