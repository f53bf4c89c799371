WITH log AS (SELECT DISTINCT * FROM statement_log)
SELECT learner_id,
  count(*) FILTER (WHERE command = 'SELECT')::BIGINT AS n_select,
  count(*) FILTER (WHERE command = 'INSERT')::BIGINT AS n_insert,
  count(*) FILTER (WHERE command = 'UPDATE')::BIGINT AS n_update,
  count(*) FILTER (WHERE command = 'DELETE')::BIGINT AS n_delete,
  count(*) FILTER (WHERE command LIKE 'CREATE%')::BIGINT AS n_ddl,
  count(*) FILTER (WHERE command IN ('BEGIN', 'COMMIT', 'ROLLBACK'))::BIGINT AS n_txn,
  count(*) FILTER (WHERE command IS NULL)::BIGINT AS n_unparsed,
  count(*) FILTER (WHERE (sqlstate IS NOT NULL AND sqlstate <> '00000'))::BIGINT AS n_failed
FROM log GROUP BY learner_id
