-- Every trial's country group.
WITH trials AS (
    SELECT *, if(payments_made >= 1, 1, 0) AS label,
           CASE WHEN country IN ('GB', 'US', 'IN', 'UNKNOWN') THEN country
                WHEN country IN ('AT', 'BE', 'BG', 'CH', 'CY', 'CZ', 'DE', 'DK', 'EE', 'EL', 'ES',
                                 'EU', 'FI', 'FR', 'HR', 'HU', 'IE', 'IS', 'IT', 'LI', 'LT', 'LU',
                                 'LV', 'MT', 'NL', 'NO', 'PL', 'PT', 'RO', 'SE', 'SI', 'SK')
                    THEN 'EUROPE'
                ELSE 'OTHER' END AS country_group
    FROM free_trials
)
SELECT trial_id, country, country_group FROM trials
