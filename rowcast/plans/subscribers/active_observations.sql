-- The observations of subscribers who have not cancelled.
SELECT * EXCLUDE (observation_date, is_cancelled) FROM chapter_views WHERE NOT is_cancelled
