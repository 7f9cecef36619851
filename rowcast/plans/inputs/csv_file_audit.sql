-- Per CSV file: its records, the ragged ones, whether its header is usual, and its original.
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
    SELECT file_name, folder, line AS header, len(f) AS width FROM split WHERE line_no = 1
),
usual AS (
    SELECT folder, header AS usual_header
    FROM headers
    GROUP BY folder, header
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY count(*) DESC, header) = 1
),
counts AS (
    SELECT file_name, header, count(*) - 1 AS n_records,
           count(*) FILTER (len(f) <> width) AS n_ragged
    FROM split JOIN headers USING (file_name)
    GROUP BY ALL
)
SELECT file_name, folder, coalesce(n_records, 0) AS n_records, coalesce(n_ragged, 0) AS n_ragged,
       coalesce(header = usual_header, false) AS header_ok,
       if(n_records > 0,
          nullif(min(file_name) OVER (PARTITION BY folder, file_text), file_name), NULL) AS copy_of
FROM files LEFT JOIN counts USING (file_name) LEFT JOIN usual USING (folder)
