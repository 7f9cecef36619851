-- Each user's summed percentages over all rated courses.
WITH cells AS (
    SELECT user_id, course_id, sum(proportion_watched * 100) AS total
    FROM course_views
    WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND isfinite(proportion_watched)
    GROUP BY ALL
),
courses AS (SELECT list(DISTINCT course_id ORDER BY course_id) AS course_ids FROM cells),
users AS (SELECT user_id, map(list(course_id), list(total)) AS totals FROM cells GROUP BY user_id)
SELECT user_id, CAST(cardinality(totals) AS INT) AS n_courses,
       list_transform(course_ids, lambda course: totals[course]) AS ratings
FROM users, courses
