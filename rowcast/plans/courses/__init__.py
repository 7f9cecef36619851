"""Course viewing: the rating matrix, recommendations and audiences."""
