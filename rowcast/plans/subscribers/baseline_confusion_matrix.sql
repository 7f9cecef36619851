-- The observations by outcome and by the prediction that idle subscribers stay idle.
SELECT if(next_month_views > 0, 0, 1) AS label, if(last_month_views > 0, 0, 1) AS prediction,
       count(*) AS n_rows
FROM chapter_views
GROUP BY ALL
