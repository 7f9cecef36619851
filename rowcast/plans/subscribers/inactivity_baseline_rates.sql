-- The counts and rates of the stay-idle rule, with each label as the positive class.
WITH scored AS (
    SELECT if(next_month_views > 0, 0, 1) AS outcome, if(last_month_views > 0, 0, 1) AS prediction
    FROM chapter_views
)
SELECT label,
       count(*) FILTER (outcome = label AND prediction = label) AS true_positives,
       count(*) FILTER (outcome <> label AND prediction = label) AS false_positives,
       count(*) FILTER (outcome = label AND prediction <> label) AS false_negatives,
       count(*) FILTER (outcome <> label AND prediction <> label) AS true_negatives,
       true_positives / nullif(true_positives + false_negatives, 0) AS true_positive_rate,
       false_positives / nullif(false_positives + true_negatives, 0) AS false_positive_rate,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       (true_positives + true_negatives) / nullif(count(outcome), 0) AS accuracy
FROM (VALUES (0), (1)) AS labels (label) LEFT JOIN scored ON true
GROUP BY label
