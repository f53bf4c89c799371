SELECT task_id, count(*)::BIGINT AS graded, (1 + count(*) FILTER (WHERE score > 50.00))::BIGINT AS hypothetical_rank,
       (count(*) FILTER (WHERE score >= 50.00))::DOUBLE / count(*) AS share_at_or_above
FROM grades WHERE score IS NOT NULL GROUP BY task_id
