-- The correlation of every pair of measures, over the sales where both are finite.
WITH names AS (
    FROM unnest([
        'price', 'bedrooms', 'bathrooms', 'sqft_living', 'sqft_lot', 'floors', 'waterfront',
        'view_rating', 'house_condition', 'grade', 'sqft_above', 'yr_built', 'yr_renovated',
        'zipcode', 'latitude', 'longitude', 'sqft_living15', 'sqft_lot15'
    ]) WITH ORDINALITY AS names (name, place)
),
numbers AS (
    SELECT list_transform([
        price, bedrooms, bathrooms, sqft_living, sqft_lot, floors, waterfront, view_rating,
        house_condition, grade, sqft_above, yr_built, yr_renovated, zipcode, latitude,
        longitude, sqft_living15, sqft_lot15
    ], lambda x: if(isfinite(x), x, NULL)) AS xs
    FROM houses
),
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b,
           if(xs[b.place] IS NULL, NULL, xs[a.place]) AS x,
           if(xs[a.place] IS NULL, NULL, xs[b.place]) AS y
    FROM names a CROSS JOIN names b LEFT JOIN numbers ON true
),
matrix AS (
    SELECT column_a, column_b, count(x) AS n_rows,
           if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
    FROM pairs
    GROUP BY column_a, column_b
)
FROM matrix
