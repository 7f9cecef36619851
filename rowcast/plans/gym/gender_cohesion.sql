-- Each gender's squared error and mean silhouette over the measures.
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS id, gender, age, height, weight, no_of_reps
    FROM gym_competitors
    WHERE gender IS NOT NULL
      AND isfinite(CAST(COLUMNS(['age', 'height', 'weight', 'no_of_reps']) AS DOUBLE))
),
clusters AS (
    SELECT gender, count(*) AS n_rows,
           var_pop(age) + var_pop(height) + var_pop(weight) + var_pop(no_of_reps) AS spread,
           avg(age) AS age,
           avg(height) AS height,
           avg(weight) AS weight,
           avg(no_of_reps) AS no_of_reps
    FROM points
    GROUP BY gender
),
distances AS (
    SELECT p.id, p.gender, p.gender = c.gender AS is_own, n_rows,
           (p.age - c.age) ^ 2
               + (p.height - c.height) ^ 2
               + (p.weight - c.weight) ^ 2
               + (p.no_of_reps - c.no_of_reps) ^ 2 + spread AS distance
    FROM points p, clusters c
),
scores AS (
    SELECT gender, min(distance * n_rows / nullif(n_rows - 1, 0)) FILTER (is_own) AS a,
           min(distance) FILTER (NOT is_own) AS b,
           if(b IS NULL, NULL, coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS score
    FROM distances
    GROUP BY id, gender
)
SELECT gender, n_rows, n_rows * spread AS sse, avg(score) AS silhouette
FROM clusters JOIN scores USING (gender)
GROUP BY ALL
