-- The confusion counts of the stay-idle rule per month and billing period.
WITH scored AS (
    SELECT DISTINCT obs_id, rebill_period_in_months,
           CAST(date_trunc('month', observation_date) AS DATE) AS month_start,
           if(next_month_views > 0, 0, 1) AS label, if(last_month_views > 0, 0, 1) AS prediction
    FROM chapter_views
    WHERE observation_date IS NOT NULL
)
SELECT month_start, rebill_period_in_months,
       count(*) FILTER (label = 1 AND prediction = 1) AS true_positives,
       count(*) FILTER (label = 0 AND prediction = 1) AS false_positives,
       count(*) FILTER (label = 1 AND prediction = 0) AS false_negatives,
       count(*) FILTER (label = 0 AND prediction = 0) AS true_negatives,
       (true_positives + true_negatives) / count(*) AS accuracy
FROM scored
GROUP BY month_start, rebill_period_in_months
