SELECT DISTINCT * FROM statement_log
