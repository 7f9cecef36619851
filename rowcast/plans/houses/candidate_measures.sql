-- Price and the measures that might explain it.
SELECT price, bedrooms, bathrooms, sqft_living, sqft_lot, floors, sqft_above, yr_built,
       sqft_living15, sqft_lot15
FROM houses
