-- Per folder and column: its name, the narrowest type of its values, and its counts.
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
headers AS (
    SELECT folder, arg_min(f, file_name) AS names FROM split WHERE line_no = 1 GROUP BY folder
),
named AS (
    SELECT folder, generate_subscripts(names, 1) AS ordinal, unnest(names) AS column_name
    FROM headers
),
fields AS (
    SELECT folder, generate_subscripts(f, 1) AS ordinal, unnest(f) AS x
    FROM split JOIN headers USING (folder)
    WHERE line_no > 1 AND len(f) = len(names)
),
spelt AS (
    SELECT *, regexp_full_match(x, '[+-]?[0-9]+') AS is_whole,
           regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN') AS is_number,
           regexp_full_match(x, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
               AND x >= '0001' AND TRY_CAST(left(x, 10) AS DATE) IS NOT NULL AS is_time
    FROM fields
),
counted AS (
    SELECT folder, ordinal, column_name,
           count(*) FILTER (x = '') AS null_count,
           count(*) FILTER (x <> '') AS value_count,
           CASE value_count
               WHEN 0 THEN 'string'
               WHEN count(TRY_CAST(x AS INT)) FILTER (is_whole) THEN 'int'
               WHEN count(TRY_CAST(x AS BIGINT)) FILTER (is_whole) THEN 'bigint'
               WHEN count(*) FILTER (is_number) THEN 'double'
               WHEN count(*) FILTER (is_time AND len(x) = 10) THEN 'date'
               WHEN count(*) FILTER (is_time) THEN 'timestamp'
               WHEN count(*) FILTER (lower(x) IN ('true', 'false')) THEN 'boolean'
               ELSE 'string'
           END AS inferred_type
    FROM named LEFT JOIN spelt USING (folder, ordinal)
    GROUP BY folder, ordinal, column_name
)
SELECT folder, CAST(ordinal AS INT) AS ordinal, column_name, inferred_type, null_count, value_count
FROM counted
