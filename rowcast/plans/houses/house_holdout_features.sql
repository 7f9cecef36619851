-- The holdout sales as sparse vectors, under the dictionaries of the training sales.
WITH sales AS (
    SELECT *, sqft_above / nullif(sqft_living, 0) AS above_share,
           CAST(CAST('0x' || left(md5('42:' || house_id), 8) AS BIGINT) % 10000 AS INT) AS bucket
    FROM houses
    WHERE isfinite(price) AND isfinite(bathrooms) AND isfinite(floors)
      AND bedrooms IS NOT NULL AND above_share IS NOT NULL
),
training AS (FROM sales WHERE bucket < 8000),
holdout AS (FROM sales WHERE bucket >= 8000),
conditions AS (
    SELECT house_condition,
           row_number() OVER (ORDER BY count(*) DESC, CAST(house_condition AS TEXT)) - 1
               AS code
    FROM training
    WHERE house_condition IS NOT NULL
    GROUP BY house_condition
),
grades AS (
    SELECT grade,
           row_number() OVER (ORDER BY count(*) DESC, CAST(grade AS TEXT)) - 1
               AS code
    FROM training
    WHERE grade IS NOT NULL
    GROUP BY grade
),
zipcodes AS (
    SELECT zipcode,
           row_number() OVER (ORDER BY count(*) DESC, CAST(zipcode AS TEXT)) - 1
               AS code
    FROM training
    WHERE zipcode IS NOT NULL
    GROUP BY zipcode
),
entries AS (
    SELECT holdout.*,
           5 + (SELECT count(*) FROM conditions) AS second_start,
           5 + (SELECT count(*) FROM conditions) + (SELECT count(*) FROM grades) AS third_start,
           (SELECT count(*) FROM zipcodes) AS third_width,
           conditions.code AS first_code, grades.code AS second_code, zipcodes.code AS third_code
    FROM holdout
    LEFT JOIN conditions USING (house_condition)
    LEFT JOIN grades USING (grade)
    LEFT JOIN zipcodes USING (zipcode)
),
vectors AS (
    SELECT *, list_filter(list_zip(
        [0, 1, 2, 3, 4, 5 + first_code, second_start + second_code, third_start + third_code],
        [bedrooms, bathrooms, sqft_living, above_share, floors, 1, 1, 1]
    ), lambda e: e[1] IS NOT NULL AND e[2] <> 0) AS non_zero
    FROM entries
)
SELECT house_id, sale_date, price AS label,
       CAST(third_start + third_width AS INT) AS vector_size,
       list_transform(non_zero, lambda e: CAST(e[1] AS INT)) AS positions,
       list_transform(non_zero, lambda e: CAST(e[2] AS DOUBLE)) AS feature_values,
       CAST(house_condition IS NOT NULL AND first_code IS NULL AS INT)
           + CAST(grade IS NOT NULL AND second_code IS NULL AS INT)
           + CAST(zipcode IS NOT NULL AND third_code IS NULL AS INT) AS n_unseen
FROM vectors
