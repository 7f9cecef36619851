-- Per table and required column: all rows, those bad in this column, and those bad in any.
WITH required (table_name, names) AS (
    VALUES
        ('gym_competitors', ['gender', 'age', 'height', 'weight', 'no_of_reps']),
        ('free_trials', ['rebill_period', 'chapter_access_count', 'seconds_watched']),
        ('houses', ['price', 'bedrooms', 'bathrooms', 'sqft_living', 'sqft_above', 'floors']),
        ('chapter_views', ['age', 'payment_method_type', 'country', 'rebill_period_in_months']),
        ('course_views', ['user_id', 'course_id', 'proportion_watched'])
),
checked (table_name, is_bad) AS (
    SELECT 'gym_competitors', [
        gender IS NULL,
        age IS NULL,
        height IS NULL,
        weight IS NULL,
        no_of_reps IS NULL
    ] FROM gym_competitors
    UNION ALL
    SELECT 'free_trials', [
        rebill_period IS NULL,
        chapter_access_count IS NULL,
        seconds_watched IS NULL
    ] FROM free_trials
    UNION ALL
    SELECT 'houses', [
        isfinite(price) IS NOT TRUE,
        bedrooms IS NULL,
        isfinite(bathrooms) IS NOT TRUE,
        coalesce(sqft_living, 0) = 0,
        sqft_above IS NULL,
        isfinite(floors) IS NOT TRUE
    ] FROM houses
    UNION ALL
    SELECT 'chapter_views', [
        age IS NULL,
        payment_method_type IS NULL,
        country IS NULL,
        rebill_period_in_months IS NULL
    ] FROM chapter_views
    UNION ALL
    SELECT 'course_views', [
        user_id IS NULL,
        course_id IS NULL,
        isfinite(proportion_watched) IS NOT TRUE
    ] FROM course_views
)
SELECT table_name, column_name, count(is_bad) AS n_rows,
       count(*) FILTER (is_bad[place]) AS n_bad,
       count(*) FILTER (list_contains(is_bad, true)) AS n_unusable
FROM (SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
      FROM required)
LEFT JOIN checked USING (table_name)
GROUP BY table_name, column_name
