SELECT client.app AS app, client.version AS version, count(*)::BIGINT AS sessions FROM db_sessions GROUP BY 1, 2
