-- The usable observations as sparse vectors, with both labels.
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
methods AS (
    SELECT payment_method_type,
           row_number() OVER (ORDER BY count(*) DESC, CAST(payment_method_type AS TEXT)) - 1
               AS code
    FROM usable
    WHERE payment_method_type IS NOT NULL
    GROUP BY payment_method_type
    QUALIFY code < count(*) OVER () - 1
),
countries AS (
    SELECT country,
           row_number() OVER (ORDER BY count(*) DESC, CAST(country AS TEXT)) - 1
               AS code
    FROM usable
    WHERE country IS NOT NULL
    GROUP BY country
    QUALIFY code < count(*) OVER () - 1
),
periods AS (
    SELECT rebill_period_in_months,
           row_number() OVER (ORDER BY count(*) DESC, CAST(rebill_period_in_months AS TEXT)) - 1
               AS code
    FROM usable
    WHERE rebill_period_in_months IS NOT NULL
    GROUP BY rebill_period_in_months
    QUALIFY code < count(*) OVER () - 1
),
entries AS (
    SELECT usable.*,
           4 + (SELECT count(*) FROM methods) AS second_start,
           4 + (SELECT count(*) FROM methods) + (SELECT count(*) FROM countries) AS third_start,
           (SELECT count(*) FROM periods) AS third_width,
           methods.code AS first_code, countries.code AS second_code, periods.code AS third_code
    FROM usable
    LEFT JOIN methods USING (payment_method_type)
    LEFT JOIN countries USING (country)
    LEFT JOIN periods USING (rebill_period_in_months)
),
vectors AS (
    SELECT *, list_filter(list_zip(
        [0, 1, 2, 3, 4 + first_code, second_start + second_code, third_start + third_code],
        [first_sub, age, all_time_views, last_month_views, 1, 1, 1]
    ), lambda e: e[1] IS NOT NULL AND e[2] <> 0) AS non_zero
    FROM entries
)
SELECT obs_id, next_month_views AS views_label, is_inactive AS inactive_label,
       CAST(third_start + third_width AS INT) AS vector_size,
       list_transform(non_zero, lambda e: CAST(e[1] AS INT)) AS positions,
       list_transform(non_zero, lambda e: CAST(e[2] AS DOUBLE)) AS feature_values
FROM vectors
