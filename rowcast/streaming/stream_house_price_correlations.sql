-- Each month's correlation of price with every candidate measure, with gaps read as 0.
WITH names AS (
    FROM unnest([
        'price', 'bedrooms', 'bathrooms', 'sqft_living', 'sqft_lot', 'floors', 'sqft_above',
        'yr_built', 'sqft_living15', 'sqft_lot15'
    ]) WITH ORDINALITY AS names (name, place)
),
numbers AS (
    SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month_start, list_transform([
        price, bedrooms, bathrooms, sqft_living, sqft_lot, floors, sqft_above, yr_built,
        sqft_living15, sqft_lot15
    ], lambda x: if(isfinite(x), x, 0)) AS xs
    FROM houses
    WHERE sale_date IS NOT NULL
)
SELECT month_start, name AS feature, count(*) AS n_rows,
       if(min(xs[1]) < max(xs[1]) AND min(xs[place]) < max(xs[place]),
          corr(xs[1], xs[place]), NULL) AS correlation
FROM numbers, names
WHERE name <> 'price'
GROUP BY month_start, name
