WITH c AS (SELECT * FROM cohorts WHERE parent_id IS NOT NULL AND (starts_on IS NULL OR ends_on IS NULL OR ends_on > starts_on)),
p AS (SELECT a.cohort_id AS cohort_a, b.cohort_id AS cohort_b,
             CASE WHEN a.starts_on IS NULL THEN b.starts_on WHEN b.starts_on IS NULL THEN a.starts_on ELSE greatest(a.starts_on, b.starts_on) END AS lo,
             CASE WHEN a.ends_on IS NULL THEN b.ends_on WHEN b.ends_on IS NULL THEN a.ends_on ELSE least(a.ends_on, b.ends_on) END AS hi
      FROM c a JOIN c b ON a.parent_id = b.parent_id AND a.cohort_id < b.cohort_id)
SELECT cohort_a, cohort_b, CAST(datediff('day', lo, hi) AS INTEGER) AS overlap_days FROM p
WHERE lo IS NULL OR hi IS NULL OR lo < hi
