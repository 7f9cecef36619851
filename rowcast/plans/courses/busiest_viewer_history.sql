-- All reports of the user who has the most.
FROM course_views
WHERE user_id = (
    SELECT user_id
    FROM course_views
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    ORDER BY count(*) DESC, user_id
    LIMIT 1
)
