-- The latest usable report of every user and course.
FROM course_views
WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND isfinite(proportion_watched)
QUALIFY row_number() OVER (
    PARTITION BY user_id, course_id ORDER BY reported_at DESC NULLS LAST, proportion_watched DESC
) = 1
