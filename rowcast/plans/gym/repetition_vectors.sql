-- Age, height, weight and gender indicators of every complete competitor.
WITH complete AS (FROM gym_competitors WHERE COLUMNS(*) IS NOT NULL),
genders AS (
    SELECT gender, row_number() OVER (ORDER BY count(*) DESC, gender) - 1 AS code,
           count(*) OVER () - 1 AS width
    FROM complete
    GROUP BY gender
)
SELECT competitor_id, no_of_reps AS label,
       CAST([age, height, weight] AS DOUBLE[])
           || list_transform(range(width), lambda i: CAST(i = code AS DOUBLE)) AS features
FROM complete JOIN genders USING (gender)
