SELECT grade_id, lower(trim(status)) AS status_norm, coalesce(score, 0.00)::DECIMAL(5,2) AS score_or_zero,
       (score IS NOT NULL AND lower(trim(status)) <> 'pending') AS is_final,
       CASE WHEN grader IS NULL OR trim(grader) = '' THEN 'unknown' ELSE trim(grader) END AS grader_or_unknown,
       (status <> lower(trim(status)) OR score IS NULL) AS changed
FROM grades
