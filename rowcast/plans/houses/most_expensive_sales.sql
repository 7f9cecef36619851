-- The 20 sales with the highest finite price.
FROM houses WHERE isfinite(price) ORDER BY price DESC, COLUMNS(*) NULLS FIRST LIMIT 20
