"""Array routines that operators run on executors, one batch or one pair at a time."""
