-- Active subscribers with filled counts, and next month's views as the label.
SELECT obs_id, payment_method_type, country, rebill_period_in_months,
       coalesce(first_sub, 0) AS first_sub, age,
       coalesce(all_time_views, 0) AS all_time_views,
       coalesce(last_month_views, 0) AS last_month_views,
       coalesce(next_month_views, 0) AS label
FROM chapter_views
WHERE NOT is_cancelled
