"""Subscriber engagement forecasting, inactivity prediction and segmentation."""
