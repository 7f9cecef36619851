-- The correlation of every pair of courses with at least five common viewers.
WITH cells AS (
    SELECT user_id, course_id, max(proportion_watched) AS x
    FROM course_views
    WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND isfinite(proportion_watched)
    GROUP BY ALL
)
SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS n_users,
       if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.course_id < b.course_id
GROUP BY course_a, course_b
HAVING n_users >= 5
