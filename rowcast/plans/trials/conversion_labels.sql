-- 1 for every trial that led to a payment.
SELECT trial_id, payments_made, if(payments_made >= 1, 1, 0) AS label FROM free_trials
