WITH g AS (SELECT task_id, lower(trim(grader)) AS grader, score FROM grades WHERE score IS NOT NULL AND trim(grader) <> ''),
p AS (SELECT DISTINCT task_id, grader FROM g),
o AS (SELECT p.task_id, p.grader, avg(g.score) AS others_mean, min(g.score) AS others_min, max(g.score) AS others_max
      FROM p LEFT JOIN g ON g.task_id IS NOT DISTINCT FROM p.task_id AND g.grader <> p.grader GROUP BY ALL)
SELECT task_id, grader, count(*) AS grades, avg(score) AS mean_score, any_value(others_mean) AS others_mean, any_value(others_min) AS others_min, any_value(others_max) AS others_max,
       CASE WHEN any_value(o.others_min) IS NOT NULL THEN count(*) FILTER (score < o.others_min OR score > o.others_max) END AS outside
FROM g JOIN o USING (task_id, grader) GROUP BY task_id, grader
