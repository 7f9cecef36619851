"""Linear and logistic regression: fitting, tuning, feature selection, scoring and persistence."""
