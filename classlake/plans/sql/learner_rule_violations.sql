SELECT rule, violations FROM (
  SELECT 'login_trimmed' AS rule, count(*) FILTER (WHERE NOT coalesce(login = trim(login, ' ' || chr(9) || chr(10) || chr(13)), TRUE))::BIGINT AS violations FROM learners
  UNION ALL SELECT 'name_present', count(*) FILTER (WHERE full_name IS NULL) FROM learners
  UNION ALL SELECT 'left_after_enrolled', count(*) FILTER (WHERE NOT coalesce(left_at >= enrolled_at, TRUE)) FROM learners
  UNION ALL SELECT 'perm_mask_range', count(*) FILTER (WHERE NOT coalesce(perm_mask BETWEEN 0 AND 15, TRUE)) FROM learners
  UNION ALL SELECT 'email_shape', count(*) FILTER (WHERE NOT coalesce(regexp_full_match(email, '[^@]+@[^@]+'), TRUE)) FROM learners)
