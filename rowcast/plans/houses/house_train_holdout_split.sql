-- Every sale's hash bucket and the set that it falls in.
SELECT house_id, sale_date, price,
       CAST(CAST('0x' || left(md5('42:' || house_id), 8) AS BIGINT) % 10000 AS INT)
           AS split_bucket,
       CASE WHEN split_bucket < 6400 THEN 'fit'
            WHEN split_bucket < 8000 THEN 'validation'
            ELSE 'holdout' END AS split_name
FROM houses
