SELECT learner_id FROM statement_log WHERE started_at >= TIMESTAMP '2026-10-01' AND started_at < TIMESTAMP '2026-11-01'
INTERSECT
SELECT learner_id FROM statement_log WHERE started_at >= TIMESTAMP '2026-11-01' AND started_at < TIMESTAMP '2026-12-01'
