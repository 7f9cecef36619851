-- The share of each living area that is above ground.
SELECT house_id, sale_date, sqft_above, sqft_living,
       sqft_above / nullif(sqft_living, 0) AS sqft_above_share
FROM houses
