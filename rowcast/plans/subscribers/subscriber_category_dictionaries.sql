-- Every category value, numbered by descending count and then by its text.
WITH counted AS (
    SELECT column_name, category, count(*) AS n_rows
    FROM (UNPIVOT (
        SELECT payment_method_type, country,
               CAST(rebill_period_in_months AS TEXT) AS rebill_period_in_months
        FROM chapter_views
    ) ON COLUMNS(*) INTO NAME column_name VALUE category)
    GROUP BY ALL
)
SELECT column_name, category,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category) - 1 AS INT)
           AS category_code,
       n_rows, category_code < count(*) OVER (PARTITION BY column_name) - 1 AS has_indicator
FROM counted
