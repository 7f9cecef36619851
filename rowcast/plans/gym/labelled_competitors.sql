-- The competitors, with their repetitions named label.
SELECT * RENAME (no_of_reps AS label) FROM gym_competitors
