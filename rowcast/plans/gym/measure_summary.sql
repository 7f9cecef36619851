-- Count, mean, sample deviation and range of each measure.
WITH names AS (
    FROM unnest([
        'age', 'height', 'weight', 'no_of_reps'
    ]) WITH ORDINALITY AS names (column_name, place)
),
numbers AS (
    SELECT CAST([
        age, height, weight, no_of_reps
    ] AS DOUBLE[]) AS xs
    FROM gym_competitors
),
finite AS (
    FROM (SELECT unnest(xs) AS x, generate_subscripts(xs, 1) AS place FROM numbers)
    WHERE isfinite(x)
)
SELECT column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_dev,
       min(x) AS min_value, max(x) AS max_value
FROM names LEFT JOIN finite USING (place)
GROUP BY column_name
