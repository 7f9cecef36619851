"""Rating matrix construction, recommender models and recommendation generation."""
