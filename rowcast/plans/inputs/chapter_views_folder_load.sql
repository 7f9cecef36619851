-- The records of the subscriber exports whose eleven fields all fit their types.
WITH files AS (
    SELECT *, list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda l: l <> '') AS lines
    FROM export_files
    WHERE suffix(file_name, '.csv')
),
lines AS (
    SELECT file_name, folder, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM files
),
split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: if(regexp_full_match(f, '"(?:[^"]|"")*"'), replace(f[2:-2], '""', '"'), f)
    ) AS f
    FROM lines
),
typed AS (
    SELECT file_name, f,
           list_transform(f, lambda x: if(regexp_full_match(x, '[+-]?[0-9]+'), x, NULL)) AS digits,
           TRY_CAST(digits[1] AS BIGINT) AS obs_id,
           if(regexp_full_match(f[2], '\d{4}-\d\d-\d\d') AND f[2] >= '0001',
              TRY_CAST(f[2] AS DATE), NULL) AS observation_date,
           CASE lower(f[3]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_cancelled,
           nullif(f[4], '') AS payment_method_type,
           nullif(f[5], '') AS country,
           TRY_CAST(digits[6] AS INT) AS rebill_period_in_months,
           TRY_CAST(digits[7] AS INT) AS first_sub,
           TRY_CAST(digits[8] AS INT) AS age,
           TRY_CAST(digits[9] AS INT) AS all_time_views,
           TRY_CAST(digits[10] AS INT) AS last_month_views,
           TRY_CAST(digits[11] AS INT) AS next_month_views
    FROM split
    WHERE folder = 'chapter_views' AND line_no > 1 AND len(f) = 11
)
SELECT * EXCLUDE (f, digits)
FROM typed
WHERE (f[1] = '' OR obs_id IS NOT NULL)
  AND (f[2] = '' OR observation_date IS NOT NULL)
  AND (f[3] = '' OR is_cancelled IS NOT NULL)
  AND (f[6] = '' OR rebill_period_in_months IS NOT NULL)
  AND (f[7] = '' OR first_sub IS NOT NULL)
  AND (f[8] = '' OR age IS NOT NULL)
  AND (f[9] = '' OR all_time_views IS NOT NULL)
  AND (f[10] = '' OR last_month_views IS NOT NULL)
  AND (f[11] = '' OR next_month_views IS NOT NULL)
