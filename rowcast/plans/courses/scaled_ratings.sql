-- One rating per usable report, at 10,000 for a whole course.
SELECT user_id, course_id, proportion_watched * 10000 AS rating
FROM course_views
WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND isfinite(proportion_watched)
