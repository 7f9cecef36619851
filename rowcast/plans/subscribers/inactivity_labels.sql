-- 1 for every observation that no viewing follows.
SELECT obs_id, next_month_views, if(next_month_views > 0, 0, 1) AS label FROM chapter_views
