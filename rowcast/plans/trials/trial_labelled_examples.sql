-- Every trial's group, label and feature vector.
WITH trials AS (
    SELECT *, if(payments_made >= 1, 1, 0) AS label,
           CASE WHEN country IN ('GB', 'US', 'IN', 'UNKNOWN') THEN country
                WHEN country IN ('AT', 'BE', 'BG', 'CH', 'CY', 'CZ', 'DE', 'DK', 'EE', 'EL', 'ES',
                                 'EU', 'FI', 'FR', 'HR', 'HU', 'IE', 'IS', 'IT', 'LI', 'LT', 'LU',
                                 'LV', 'MT', 'NL', 'NO', 'PL', 'PT', 'RO', 'SE', 'SI', 'SK')
                    THEN 'EUROPE'
                ELSE 'OTHER' END AS country_group
    FROM free_trials
),
codes AS (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country_group) - 1 AS INT) AS group_code,
           country_group, count(*) AS n_trials
    FROM trials
    GROUP BY country_group
)
SELECT trial_id, country_group, label,
       if(rebill_period IS NULL OR chapter_access_count IS NULL OR seconds_watched IS NULL, NULL,
          CAST([group_code, rebill_period, chapter_access_count, seconds_watched] AS DOUBLE[]))
           AS features
FROM trials JOIN codes USING (country_group)
