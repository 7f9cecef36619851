-- Each zip code's centre, squared error and mean silhouette on the map.
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS id, zipcode, latitude, longitude
    FROM houses
    WHERE zipcode IS NOT NULL
      AND isfinite(CAST(COLUMNS(['latitude', 'longitude']) AS DOUBLE))
),
clusters AS (
    SELECT zipcode, count(*) AS n_rows,
           var_pop(latitude) + var_pop(longitude) AS spread,
           avg(latitude) AS latitude,
           avg(longitude) AS longitude
    FROM points
    GROUP BY zipcode
),
distances AS (
    SELECT p.id, p.zipcode, p.zipcode = c.zipcode AS is_own, n_rows,
           (p.latitude - c.latitude) ^ 2
               + (p.longitude - c.longitude) ^ 2 + spread AS distance
    FROM points p, clusters c
),
scores AS (
    SELECT zipcode, min(distance * n_rows / nullif(n_rows - 1, 0)) FILTER (is_own) AS a,
           min(distance) FILTER (NOT is_own) AS b,
           if(b IS NULL, NULL, coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS score
    FROM distances
    GROUP BY id, zipcode
)
SELECT zipcode, n_rows, latitude AS center_latitude, longitude AS center_longitude,
       n_rows * spread AS sse, avg(score) AS silhouette
FROM clusters JOIN scores USING (zipcode)
GROUP BY ALL
