-- Count, mean, sample deviation and range of the finite values of each numeric column.
WITH names AS (
    FROM unnest([
        'house_id', 'price', 'bedrooms', 'bathrooms', 'sqft_living', 'sqft_lot', 'floors',
        'waterfront', 'view_rating', 'house_condition', 'grade', 'sqft_above', 'yr_built',
        'yr_renovated', 'zipcode', 'latitude', 'longitude', 'sqft_living15', 'sqft_lot15'
    ]) WITH ORDINALITY AS names (column_name, place)
),
numbers AS (
    SELECT CAST([
        house_id, price, bedrooms, bathrooms, sqft_living, sqft_lot, floors, waterfront,
        view_rating, house_condition, grade, sqft_above, yr_built, yr_renovated, zipcode,
        latitude, longitude, sqft_living15, sqft_lot15
    ] AS DOUBLE[]) AS xs
    FROM houses
),
finite AS (
    FROM (SELECT unnest(xs) AS x, generate_subscripts(xs, 1) AS place FROM numbers)
    WHERE isfinite(x)
)
SELECT column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_dev,
       min(x) AS min_value, max(x) AS max_value
FROM names LEFT JOIN finite USING (place)
GROUP BY column_name
