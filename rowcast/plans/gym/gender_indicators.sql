-- One indicator per gender but the rarest.
WITH genders AS (
    SELECT gender, row_number() OVER (ORDER BY count(*) DESC, gender) - 1 AS code,
           count(*) OVER () - 1 AS width
    FROM gym_competitors
    WHERE gender IS NOT NULL
    GROUP BY gender
)
SELECT competitor_id, gender,
       list_transform(range(width), lambda i: CAST(i = code AS DOUBLE)) AS indicators
FROM gym_competitors JOIN genders USING (gender)
