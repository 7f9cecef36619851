-- The correlation of every numeric feature and every indicator with both labels.
WITH usable AS (
    SELECT * REPLACE (
        coalesce(first_sub, 0) AS first_sub,
        coalesce(all_time_views, 0) AS all_time_views,
        coalesce(last_month_views, 0) AS last_month_views,
        coalesce(next_month_views, 0) AS next_month_views
    ), if(next_month_views > 0, 0, 1) AS is_inactive
    FROM chapter_views
    WHERE COLUMNS(['age', 'payment_method_type', 'country', 'rebill_period_in_months']) IS NOT NULL
),
named AS (
    SELECT *, ['payment_method_type=' || payment_method_type, 'country=' || country,
               'rebill_period_in_months=' || rebill_period_in_months] AS own_terms
    FROM usable
),
terms AS (
    SELECT term, CAST(list_contains(own_terms, term) AS INT) AS x, next_month_views, is_inactive
    FROM named, (SELECT DISTINCT unnest(own_terms) AS term FROM named)
    UNION ALL
    SELECT unnest(['first_sub', 'age', 'all_time_views', 'last_month_views']),
           unnest([first_sub, age, all_time_views, last_month_views]), next_month_views, is_inactive
    FROM usable
)
SELECT term,
       if(min(x) < max(x) AND min(next_month_views) < max(next_month_views),
          corr(x, next_month_views), NULL) AS views_correlation,
       if(min(x) < max(x) AND min(is_inactive) < max(is_inactive),
          corr(x, is_inactive), NULL) AS inactive_correlation
FROM terms
GROUP BY term
