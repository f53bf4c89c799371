WITH s AS (SELECT DISTINCT log_seq, session_id, learner_id, started_at, sqlstate, coalesce(sqlstate <> '00000', false) AS f,
                  list_distinct(list_transform(regexp_extract_all(statement, '[\p{L}\p{N}_]+'), lambda x: lower(x))) AS w
           FROM statement_log WHERE session_id IS NOT NULL),
p AS (SELECT a.log_seq, b.log_seq AS other, b.f, b.started_at, a.started_at AS since,
             row_number() OVER (PARTITION BY a.log_seq ORDER BY b.started_at, b.log_seq) AS tries
      FROM s a JOIN s b ON a.session_id = b.session_id AND (b.started_at, b.log_seq) > (a.started_at, a.log_seq)
      WHERE a.f AND len(a.w) > 0 AND len(b.w) > 0 AND 3 * len(list_intersect(a.w, b.w)) >= len(a.w) + len(b.w)),
r AS (SELECT log_seq, min(tries) AS tries, arg_min(other, tries) AS repaired_by, arg_min(epoch_us(started_at) - epoch_us(since), tries) / 1e6 AS seconds
      FROM p WHERE NOT f GROUP BY log_seq)
SELECT log_seq, learner_id, sqlstate, repaired_by, tries, seconds FROM s LEFT JOIN r USING (log_seq) WHERE f
