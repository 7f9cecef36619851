-- Price against all candidates, then the shortlist against itself, with gaps read as 0.
WITH names AS (
    FROM unnest([
        'price', 'bedrooms', 'bathrooms', 'sqft_living', 'sqft_lot', 'floors', 'sqft_above',
        'yr_built', 'sqft_living15', 'sqft_lot15'
    ]) WITH ORDINALITY AS names (name, place)
),
numbers AS (
    SELECT list_transform([
        price, bedrooms, bathrooms, sqft_living, sqft_lot, floors, sqft_above, yr_built,
        sqft_living15, sqft_lot15
    ], lambda x: if(isfinite(x), x, 0)) AS xs
    FROM houses
),
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, xs[a.place] AS x, xs[b.place] AS y
    FROM names a CROSS JOIN names b LEFT JOIN numbers ON true
),
matrix AS (
    SELECT column_a, column_b, count(x) AS n_rows,
           if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
    FROM pairs
    GROUP BY column_a, column_b
)
SELECT 'target' AS stage, column_a, column_b, correlation FROM matrix WHERE column_a = 'price'
UNION ALL
SELECT 'pairs', column_a, column_b, correlation
FROM matrix
WHERE list_has_all(
    ['price', 'bedrooms', 'bathrooms', 'sqft_living', 'floors', 'sqft_above'], [column_a, column_b]
)
