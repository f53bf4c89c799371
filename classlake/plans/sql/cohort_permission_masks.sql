SELECT cohort_id, count(*)::BIGINT AS learners, bool_or((perm_mask & 8) <> 0) AS any_admin,
       bool_and((perm_mask & 2) <> 0) AS all_write, bit_or(perm_mask) AS mask_or, bit_and(perm_mask) AS mask_and,
       bit_xor(perm_mask) AS mask_xor
FROM learners GROUP BY cohort_id
