-- The codes of every observation's three categories.
WITH methods AS (
    SELECT payment_method_type,
           row_number() OVER (ORDER BY count(*) DESC, CAST(payment_method_type AS TEXT)) - 1
               AS code
    FROM chapter_views
    WHERE payment_method_type IS NOT NULL
    GROUP BY payment_method_type
),
countries AS (
    SELECT country,
           row_number() OVER (ORDER BY count(*) DESC, CAST(country AS TEXT)) - 1
               AS code
    FROM chapter_views
    WHERE country IS NOT NULL
    GROUP BY country
),
periods AS (
    SELECT rebill_period_in_months,
           row_number() OVER (ORDER BY count(*) DESC, CAST(rebill_period_in_months AS TEXT)) - 1
               AS code
    FROM chapter_views
    WHERE rebill_period_in_months IS NOT NULL
    GROUP BY rebill_period_in_months
)
SELECT obs_id,
       CAST(methods.code AS INT) AS payment_method_type_code,
       CAST(countries.code AS INT) AS country_code,
       CAST(periods.code AS INT) AS rebill_period_in_months_code
FROM chapter_views
LEFT JOIN methods USING (payment_method_type)
LEFT JOIN countries USING (country)
LEFT JOIN periods USING (rebill_period_in_months)
