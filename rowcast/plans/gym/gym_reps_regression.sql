-- Least-squares predictions, found by removing one feature after another from all later ones.
WITH complete AS (FROM gym_competitors WHERE COLUMNS(*) IS NOT NULL),
without_gender AS (
    SELECT competitor_id, no_of_reps AS label,
           age - avg(age) OVER same AS a, height - avg(height) OVER same AS h,
           weight - avg(weight) OVER same AS w, no_of_reps - avg(no_of_reps) OVER same AS y
    FROM complete
    WINDOW same AS (PARTITION BY gender)
),
without_age AS (
    SELECT competitor_id, label,
           h - a * sum(a * h) OVER () / greatest(sum(a * a) OVER (), 1e-9) AS h,
           w - a * sum(a * w) OVER () / greatest(sum(a * a) OVER (), 1e-9) AS w,
           y - a * sum(a * y) OVER () / greatest(sum(a * a) OVER (), 1e-9) AS y
    FROM without_gender
),
without_height AS (
    SELECT competitor_id, label,
           w - h * sum(h * w) OVER () / greatest(sum(h * h) OVER (), 1e-9) AS w,
           y - h * sum(h * y) OVER () / greatest(sum(h * h) OVER (), 1e-9) AS y
    FROM without_age
),
residuals AS (
    SELECT competitor_id, label,
           y - w * sum(w * y) OVER () / greatest(sum(w * w) OVER (), 1e-9) AS y
    FROM without_height
)
SELECT competitor_id, label, label - y AS prediction FROM residuals
