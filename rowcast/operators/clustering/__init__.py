"""K-means clustering and cluster quality metrics."""
