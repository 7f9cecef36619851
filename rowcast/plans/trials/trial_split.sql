-- The trials, marked by whether their hash bucket is held out.
SELECT *, CAST(CAST('0x' || left(md5('42:' || trial_id), 8) AS BIGINT) % 10000 AS INT) >= 8000
              AS is_holdout
FROM free_trials
