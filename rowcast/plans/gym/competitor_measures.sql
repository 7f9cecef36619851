-- The id and the numeric measures of every competitor.
SELECT competitor_id, age, height, weight, no_of_reps FROM gym_competitors
