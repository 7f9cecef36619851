WITH pairs AS (
    SELECT DISTINCT user_id, course_id,
           ('0x' || left(md5('42:' || user_id || ':' || course_id), 8))::BIGINT % 10000 >= 9000
               AS is_holdout
    FROM course_views
    WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND isfinite(proportion_watched)
), courses AS (
    SELECT course_id, count(*) AS n_viewers FROM pairs WHERE NOT is_holdout GROUP BY course_id
), offers AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY n_viewers DESC, course_id)::INTEGER
               AS rec_rank,
           course_id, n_viewers, is_holdout IS NOT NULL AS is_hit
    FROM (SELECT * FROM (SELECT DISTINCT user_id FROM pairs), courses)
    LEFT JOIN pairs USING (user_id, course_id)
    WHERE is_holdout IS NOT FALSE
    QUALIFY rec_rank <= 5
), tested AS (
    SELECT bool_or(is_hit) AS has_hit
    FROM offers
    WHERE user_id IN (SELECT user_id FROM pairs WHERE NOT is_holdout)
      AND user_id IN (SELECT user_id FROM pairs JOIN courses USING (course_id) WHERE is_holdout)
    GROUP BY user_id
)
SELECT *, (SELECT avg(has_hit::INTEGER) FROM tested) AS holdout_hit_rate
FROM offers
