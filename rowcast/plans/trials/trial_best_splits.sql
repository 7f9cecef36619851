-- The cut-off with the highest Gini gain for each usage measure.
WITH counted AS (
    SELECT feature, threshold, count(*) AS n, count(*) FILTER (payments_made >= 1) AS converted
    FROM (UNPIVOT free_trials ON rebill_period, chapter_access_count, seconds_watched
          INTO NAME feature VALUE threshold)
    GROUP BY ALL
),
sides AS (
    SELECT feature, threshold,
           CAST(sum(n) OVER so_far AS BIGINT) AS left_rows,
           CAST(sum(converted) OVER so_far AS BIGINT) AS left_converted,
           CAST(sum(n) OVER whole - left_rows AS BIGINT) AS right_rows,
           CAST(sum(converted) OVER whole - left_converted AS BIGINT) AS right_converted
    FROM counted
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY threshold)
),
shares AS (
    SELECT *, left_converted / left_rows AS l, right_converted / right_rows AS r,
           (left_converted + right_converted) / (left_rows + right_rows) AS p
    FROM sides
    WHERE right_rows > 0
)
SELECT feature, threshold,
       2 * p * (1 - p) - 2 * (left_rows * l * (1 - l) + right_rows * r * (1 - r))
           / (left_rows + right_rows) AS gain,
       left_rows, left_converted, right_rows, right_converted
FROM shares
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY round(gain, 14) DESC, threshold) = 1
