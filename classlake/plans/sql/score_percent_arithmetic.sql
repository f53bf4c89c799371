SELECT g.grade_id, CAST(floor(g.score * 100 / t.max_score) AS INTEGER) AS pct_floor,
       (t.max_score - g.score)::DECIMAL(6,2) AS points_missing, g.score > t.max_score AS over_max
FROM grades g JOIN tasks t USING (task_id) WHERE g.score IS NOT NULL
