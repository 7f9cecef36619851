-- The observations with 0 for every missing count.
SELECT * REPLACE (
    coalesce(first_sub, 0) AS first_sub,
    coalesce(all_time_views, 0) AS all_time_views,
    coalesce(last_month_views, 0) AS last_month_views,
    coalesce(next_month_views, 0) AS next_month_views
)
FROM chapter_views
