WITH kept AS (
    SELECT date_trunc('month', observation_date)::DATE AS observed,
           coalesce(first_sub, 0) AS first_sub, age,
           coalesce(all_time_views, 0) AS all_time_views,
           coalesce(last_month_views, 0) AS last_month_views,
           coalesce(next_month_views, 0) AS next_month_views,
           payment_method_type, country, rebill_period_in_months::VARCHAR AS rebill_period_in_months
    FROM chapter_views
    WHERE observation_date IS NOT NULL AND age IS NOT NULL AND payment_method_type IS NOT NULL
      AND country IS NOT NULL AND rebill_period_in_months IS NOT NULL
), cells AS (
    SELECT observed, feature, number, NULL::VARCHAR AS category, count(*) AS n
    FROM kept UNPIVOT (
        number FOR feature IN (first_sub, age, all_time_views, last_month_views, next_month_views)
    )
    GROUP BY observed, feature, number
    UNION ALL
    SELECT observed, feature, NULL, category, count(*)
    FROM kept UNPIVOT (
        category FOR feature IN (payment_method_type, country, rebill_period_in_months)
    )
    GROUP BY observed, feature, category
), compared AS (
    SELECT month_start, feature, number, category,
           sum(if(observed = month_start, n, 0)) AS n_month,
           sum(if(observed < month_start, n, 0)) AS n_past
    FROM (SELECT DISTINCT observed AS month_start FROM kept) JOIN cells ON observed <= month_start
    GROUP BY ALL
), summed AS (
    SELECT *,
           sum(n_month) OVER whole AS month_rows, sum(n_past) OVER whole AS past_rows,
           sum(n_month) OVER below AS month_below, sum(n_past) OVER below AS past_below
    FROM compared
    WINDOW whole AS (PARTITION BY month_start, feature),
           below AS (PARTITION BY month_start, feature ORDER BY number)
)
SELECT month_start, feature, month_rows::BIGINT AS month_rows, past_rows::BIGINT AS past_rows,
       if(count(category) = 0,
          max(abs(month_below / month_rows - past_below / past_rows)),
          sum(abs(n_month / month_rows - n_past / past_rows)) / 2) AS drift,
       if(count(category) = 0, NULL, sum(if(n_past = 0, n_month, 0)))::BIGINT AS unseen_rows
FROM summed
WHERE past_rows > 0
GROUP BY month_start, feature, month_rows, past_rows
